"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads its tables from ``data_dir`` (``<name>.parquet``) and returns a
DataFrame; jobs that maintain tables also write them, to a folder given by the
caller or to a fresh folder under the session's checkpoint location.
"""

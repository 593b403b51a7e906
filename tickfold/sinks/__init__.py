"""Writers for keyed tables: bar tables, the trade archive, signal and text logs."""

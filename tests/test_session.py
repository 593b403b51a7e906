"""Working folders of jobs, by what a session has set."""

from types import SimpleNamespace

import pytest

from tickfold.session import new_run_dir


def session(master, **settings):
    conf = {name.replace("_", "."): value for name, value in settings.items()}
    return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))


def test_runs_lie_in_the_shared_folder():
    spark = session("spark://host:7077", spark_checkpoint_dir="hdfs://shared/work/")
    first, second = new_run_dir(spark, "bars"), new_run_dir(spark, "bars")
    assert first.startswith("hdfs://shared/work/tickfold/runs/bars-") and first != second


def test_only_local_sessions_fall_back_to_the_warehouse():
    warehouse = {"spark_sql_warehouse_dir": "file:/data/warehouse"}
    assert new_run_dir(session("local[4]", **warehouse), "bars").startswith("/data/warehouse/_tickfold/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_run_dir(session("spark://host:7077", **warehouse), "bars")

from types import SimpleNamespace

import pytest

from tessera.session import run_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(configured.rstrip("/"))


def test_a_cluster_without_a_shared_folder_is_refused():
    def session(master, warehouse):
        context = SimpleNamespace(master=master, getConf=dict, getCheckpointDir=lambda: "set")
        return SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse})

    for warehouse in ("/data/warehouse", "file:/data/warehouse", "warehouse"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_dir(session("yarn", warehouse))
        assert shared_dir(session("local[4]", warehouse)).startswith(warehouse)
    assert shared_dir(session("yarn", "hdfs://host/warehouse")).startswith("hdfs://host/warehouse/")

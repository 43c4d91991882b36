"""Where jobs put their tables: the cluster's shared folder."""

import pytest

from cubeflow.sinks.storage import run_folder, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, checkpoint, master="yarn"):
        self.checkpoint = checkpoint
        self.master = master

    def getCheckpointDir(self):
        return self.checkpoint


class _Session:
    """Stands in for a session: only the two settings the folder depends on."""

    def __init__(self, values, checkpoint=None):
        self.conf = _Conf(values)
        self.sparkContext = _Context(checkpoint)


def test_checkpoint_dir_setting_wins():
    s = _Session({"spark.checkpoint.dir": "hdfs:///shared/ck/", "spark.sql.warehouse.dir": "hdfs:///wh"})
    assert shared_root(s) == "hdfs:///shared/ck"


def test_context_checkpoint_dir_is_used_next():
    s = _Session({"spark.sql.warehouse.dir": "hdfs:///wh"}, checkpoint="hdfs:///ctx/ck")
    assert shared_root(s) == "hdfs:///ctx/ck"


def test_warehouse_is_the_last_resort():
    s = _Session({"spark.sql.warehouse.dir": "hdfs:///wh/"})
    assert shared_root(s) == "hdfs:///wh/_cubeflow_work"


def test_a_cluster_does_not_use_the_disk_of_one_machine():
    s = _Session({"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(s)
    s.sparkContext.master = "local[8]"
    assert shared_root(s) == "file:/home/me/spark-warehouse/_cubeflow_work"


def test_each_run_gets_a_new_folder():
    s = _Session({"spark.checkpoint.dir": "hdfs:///shared"})
    a, b = run_folder(s, "job"), run_folder(s, "job")
    assert a != b and a.startswith("hdfs:///shared/cubeflow/job/")

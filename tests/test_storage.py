"""Where jobs write: the shared checkpoint folder, never a local fallback on a cluster."""

import pytest

from lodestar import storage


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def getCheckpointDir(self):
        return None


class _Session:
    """A made-up session object exposing only what the folder lookup reads."""

    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_configured_folder_is_used():
    session = _Session({"spark.checkpoint.dir": "hdfs://shared/checkpoints/", "spark.master": "yarn"})
    assert storage.shared_dir(session) == "hdfs://shared/checkpoints"
    run = storage.new_run_dir(session, "job")
    assert run.startswith("hdfs://shared/checkpoints/lodestar-runs/job/")


def test_cluster_without_a_shared_folder_refuses():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_dir(_Session({"spark.master": "yarn"}))


def test_session_folder_is_used(spark):
    assert storage.shared_dir(spark)

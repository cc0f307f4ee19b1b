"""Where jobs write: the shared checkpoint folder, read from the session."""

from __future__ import annotations

import pytest

from tillgrid.plans.workspace import new_run_dir, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = f"file:{path}/run"


class _Session:
    """A stand-in exposing only the settings the workspace reads."""

    def __init__(self, master, conf=None, checkpoint_dir=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint_dir)


def test_setting_wins():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/"}, "hdfs://nn/shared/x")
    assert shared_root(session) == "hdfs://nn/shared"
    assert new_run_dir(session, "job").startswith("hdfs://nn/shared/tillgrid/job/")


def test_context_folder_when_setting_is_missing():
    session = _Session("spark://cluster:7077", {}, "hdfs://nn/ckpt/abc")
    assert shared_root(session) == "hdfs://nn/ckpt/abc"


def test_local_session_gets_its_own_folder():
    session = _Session("local[4]")
    root = shared_root(session)
    assert root.startswith("file:") and session.sparkContext.getCheckpointDir() == root


def test_cluster_without_shared_folder_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_Session("spark://cluster:7077"))


def test_run_folders_differ():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared"})
    session.sparkContext.checkpoint_dir = "hdfs://nn/shared/x"
    assert new_run_dir(session, "job") != new_run_dir(session, "job")

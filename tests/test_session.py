"""Where jobs keep their intermediate folders."""

from __future__ import annotations

import pytest

from obsflow.session import checkpoint_root, run_folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self._dir = checkpoint

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(conf or {})


def test_cluster_session_needs_a_shared_folder():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077"))


def test_setting_is_read_from_the_session():
    s = _Session("spark://cluster:7077", conf={"spark.checkpoint.dir": "hdfs://nn/ckpt"})
    assert checkpoint_root(s) == "hdfs://nn/ckpt"
    a, b = run_folder(s, "job"), run_folder(s, "job")
    assert a != b and a.startswith("hdfs://nn/ckpt/obsflow/job-")


def test_local_session_without_setting_gets_its_own_folder():
    s = _Session("local[2]")
    root = checkpoint_root(s)
    assert root and checkpoint_root(s) == root


def test_command_line_finds_jobs_by_name():
    from obsflow.__main__ import find_job
    from obsflow.plans import messages, streams

    assert find_job("state_year_summary") is messages.state_year_summary
    assert find_job("tail_topic") is streams.tail_topic
    with pytest.raises(SystemExit):
        find_job("read_table")

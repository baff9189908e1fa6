"""The shared checkpoint folder is read from the session, never invented."""

from __future__ import annotations

import pytest

from worksight.session import DEFAULT_CONF, checkpoint_root, new_run_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Option:
    def __init__(self, value):
        self.value = value

    def isDefined(self):
        return self.value is not None

    def get(self):
        return self.value


class _Session:
    """A stand-in exposing only what the helpers read."""

    def __init__(self, conf_value, context_value):
        self.conf = _Conf(conf_value)
        option = _Option(context_value)

        class _Sc:
            def getCheckpointDir(self):
                return option

        class _Jsc:
            def sc(self):
                return _Sc()

        class _Context:
            _jsc = _Jsc()

        self.sparkContext = _Context()


def test_reads_the_session_setting():
    assert checkpoint_root(_Session("hdfs:///shared/ckpt/", None)) == "hdfs:///shared/ckpt"
    assert checkpoint_root(_Session(None, "file:/shared/ckpt")) == "file:/shared/ckpt"
    run = new_run_dir(_Session("s3://bucket/ckpt", None), "series")
    assert run.startswith("s3://bucket/ckpt/series-")


def test_missing_setting_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session(None, None))


def test_defaults_keep_the_ui_off_and_adaptive_execution_on(spark):
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert checkpoint_root(spark)

"""Session settings and the shared folder where jobs keep their state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here benefits from; a deployment may override any.
DEFAULT_CONF = {
    # Runtime re-planning: coalesces small shuffle partitions, splits skewed
    # ones (one DOI holds about a tenth of the corpus) and switches joins to
    # broadcast once real sizes are known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dates are calendar values; keep the wall clock out of them.
    "spark.sql.session.timeZone": "UTC",
    # Word counts and per-DOI state grow with the vocabulary and corpus.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "worksight", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job state live below it, so
    they survive the loss of any executor.  It is read from the session and
    never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below :func:`checkpoint_root`."""
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(checkpoint_root(spark))


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`checkpoint_root` for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"

"""Replay-safe outputs for ``foreachBatch``.

Structured Streaming re-runs the last micro-batch after a restart with the
same id and the same input.  Every writer here stores a micro-batch under a
folder named by its id and overwrites that folder, so a replay replaces its
own earlier attempt instead of adding rows twice.  Readers see the union of
all batch folders, or for whole-result outputs only the newest one.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Store one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(out_dir, batch_id))


def append_per_batch(out_dir: str, checkpoint: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each micro-batch with :func:`write_batch`.

    Batch numbers start anew with every checkpoint.  Where several streams may
    store into one folder over time, pass the stream's ``checkpoint``: its
    batches then lie below the id that Spark keeps there, beside those of others.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        folder = out_dir.rstrip("/")
        if checkpoint:
            kept = df.sparkSession.read.text(f"{checkpoint}/metadata").first()[0]
            folder = f"{folder}/stream={json.loads(kept)['id']}"
        write_batch(df, folder, batch_id)

    return run


def read_batches(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """All stored micro-batches, with their ``batch_id``; empty before the first."""
    try:
        return spark.read.schema(schema).option("basePath", out_dir).parquet(out_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def batch_ids(spark: SparkSession, out_dir: str) -> list[int]:
    """Ids of the micro-batches stored under ``out_dir`` (a folder listing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    prefix = BATCH_COLUMN + "="
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            ids.append(int(name[len(prefix):]))
    return sorted(ids)


def read_newest(spark: SparkSession, out_dir: str, schema, before: int | None = None) -> DataFrame:
    """The newest complete micro-batch output (older than batch ``before`` if given)."""
    ids = [i for i in batch_ids(spark, out_dir) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(out_dir, ids[-1]))


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """From a change log of updated rows, each key's row of the newest batch."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col("v")[c].alias(c) for c in values])

"""Rows added per landed file, reported as rows land.

A streaming aggregation per ``source_file`` in update mode: each trigger
stores only the files whose totals changed, as a change log.  Reading takes
each file's newest totals, so the state and every write stay proportional
to the files that changed, and a restart resumes from the checkpointed
totals without counting a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from worksight.streaming import runner, sinks

FILE_TOTALS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("last_landed_at", T.TimestampNTZType()),
    ]
)


def file_totals(rows: DataFrame) -> DataFrame:
    """Running rows, least route and last landing time per landed file."""
    return rows.groupBy("source_file").agg(
        F.min("route").alias("route"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("landed_at").alias("last_landed_at"),
    )


def start_file_counts(rows: DataFrame, out_dir: str, checkpoint_dir: str,
                      every: str | None = None) -> StreamingQuery:
    """Store changed per-file totals at every trigger."""
    return runner.start(file_totals(rows), sinks.append_per_batch(out_dir), checkpoint_dir, every,
                        "update")


def read_file_counts(spark, out_dir: str) -> DataFrame:
    """Each landed file's newest totals."""
    changes = sinks.read_batches(spark, out_dir, FILE_TOTALS)
    return sinks.latest_per_key(changes, ["source_file"]).select(*FILE_TOTALS.fieldNames())

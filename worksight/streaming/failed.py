"""Failed or unreadable responses quarantined as they land.

Each micro-batch stores its failed responses, and separately the requests
it delivered a usable response for.  Whether a failure was recovered is a
join of the two logs at read time, so a retry that lands after the failure,
in a later micro-batch, still marks it recovered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from worksight.sources.pages import REQUEST_KEYS, parses_as_object
from worksight.streaming import runner, sinks

FAILED = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("harvest_id", T.LongType()),
        T.StructField("request_cursor", T.StringType()),
        T.StructField("request_offset", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
DELIVERED = T.StructType(
    [
        T.StructField("harvest_id", T.LongType()),
        T.StructField("request_cursor", T.StringType()),
        T.StructField("request_offset", T.IntegerType()),
    ]
)


def start_quarantine(pages: DataFrame, failed_dir: str, delivered_dir: str, checkpoint_dir: str,
                     every: str | None = None) -> StreamingQuery:
    """Store failed responses and delivered requests of a stream of responses."""
    marked = pages.select(
        *REQUEST_KEYS, "page_id", "http_status",
        ((F.col("http_status") == 200) & parses_as_object(F.col("body"))).alias("usable"),
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            failed = batch.where(~F.col("usable")).withColumn(
                "reason",
                F.when(F.col("http_status") == 200, F.lit("unparseable")).otherwise(F.lit("http")),
            )
            sinks.write_batch(failed.select(*FAILED.fieldNames()), failed_dir, batch_id)
            sinks.write_batch(
                batch.where(F.col("usable")).select(*REQUEST_KEYS).distinct(), delivered_dir, batch_id
            )
        finally:
            batch.unpersist()

    return runner.start(marked, run, checkpoint_dir, every)


def read_quarantine(spark, failed_dir: str, delivered_dir: str) -> DataFrame:
    """Quarantined responses with ``recovered`` as of everything landed so far."""
    failed = sinks.read_batches(spark, failed_dir, FAILED)
    delivered = (
        sinks.read_batches(spark, delivered_dir, DELIVERED)
        .select(*REQUEST_KEYS)
        .distinct()
        .withColumn("recovered", F.lit(True))
    )
    cond = [failed[k].eqNullSafe(delivered[k]) for k in REQUEST_KEYS]
    return failed.join(delivered, cond, "left").select(
        failed["page_id"], failed["harvest_id"], failed["http_status"], "reason",
        F.coalesce(delivered["recovered"], F.lit(False)).alias("recovered"),
    )

"""Continuous ingest: newly landed API responses become corpus rows.

Responses are read as a stream in landing order.  Usable responses
(HTTP 200, parseable) are de-duplicated per request in the state store, so a
response landing twice - in one micro-batch, in two, or across a restart -
adds its works once.  No watermark is set: a response fetched weeks late is
processed like any other, and the state holds one key per request.

Each micro-batch's works are flattened by their page's route rules and
stored in the corpus folder under ``stream/batch_id=N``; the batch-written
files of the same corpus stay readable beside them.  Unusable responses are
stored by a second query in the quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from worksight import schemas
from worksight.operators.normalize import flat_fields
from worksight.sources.pages import REQUEST_KEYS, explode_items, parses_as_object, with_envelope
from worksight.streaming import runner, sinks

STREAM_SUBDIR = "stream"
QUARANTINE_COLUMNS = ["page_id", "harvest_id", "route", "request_cursor", "request_offset",
                      "http_status", "fetched_at", "reason"]


def usable_requests(pages: DataFrame) -> DataFrame:
    """Usable responses of a page stream, one per request across all micro-batches."""
    ok = with_envelope(pages.where(F.col("http_status") == 200)).where(F.col("parsed"))
    return ok.dropDuplicates(REQUEST_KEYS)


def rows_of(pages: DataFrame) -> DataFrame:
    """Corpus rows of usable responses, by each page's route rules."""
    items = explode_items(pages, ["route", "harvest_id", "request_cursor", "request_offset", "update_from"])
    return items.select(
        "route", "harvest_id", "request_cursor", "request_offset",
        *flat_fields(F.col("item"), F.col("route")),
        F.col("update_from").alias("update_date"),
    )


def quarantined(pages: DataFrame) -> DataFrame:
    """Responses that failed (``http``) or cannot be parsed (``unparseable``)."""
    ok_status = F.col("http_status") == 200
    parsed = parses_as_object(F.col("body"))
    return pages.where(~(ok_status & parsed)).withColumn(
        "reason", F.when(ok_status, F.lit("unparseable")).otherwise(F.lit("http"))
    ).select(*QUARANTINE_COLUMNS)


def start_ingest(pages: DataFrame, corpus_dir: str, quarantine_dir: str, checkpoint_dir: str,
                 every: str | None = None) -> list[StreamingQuery]:
    """Start the ingest and quarantine queries over a stream of landed responses."""
    out = f"{corpus_dir.rstrip('/')}/{STREAM_SUBDIR}"
    ingest = runner.start(
        rows_of(usable_requests(pages)), sinks.append_per_batch(out, f"{checkpoint_dir}/ingest"),
        f"{checkpoint_dir}/ingest", every
    )
    quarantine = runner.start(
        quarantined(pages), sinks.append_per_batch(quarantine_dir, f"{checkpoint_dir}/quarantine"),
        f"{checkpoint_dir}/quarantine", every
    )
    return [ingest, quarantine]


def read_stream_rows(spark, corpus_dir: str) -> DataFrame:
    """Corpus rows the stream has stored so far (without batch-written rows)."""
    return sinks.read_batches(spark, f"{corpus_dir.rstrip('/')}/{STREAM_SUBDIR}", schemas.INGESTED)

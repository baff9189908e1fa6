"""Offset plans of daily harvests, as the offset pager walks them.

Offsets go 0, 20, 40, ...  After offset ``k`` the pager asks for ``k + 20``
while ``k + 20 < T``, ``T`` being the ``total-results`` of the response at
``k``, or the last one known when that response is missing.  With nothing
known at offset 0 it stops there.

The known totals form a step function over offsets.  Within the step that
starts at offset ``o`` with total ``T`` the walk stops at the first
multiple of 20 not below ``max(o, T - 20)``, unless the next step starts
first.  A two-level ``lead`` over each harvest's known responses (see
:func:`next_known_offset`) finds where every step ends and so its candidate
stop; the earliest one ends the plan, which is then generated with
``sequence``.  No walk is simulated, no harvest is collected, and no window
orders more than one bucket of offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worksight.operators.chains import backfill_resume_points
from worksight.sources.pages import counted_pages, one_per_request

PAGE_SIZE = 20
# Offsets ordered together when finding each step's successor.
BUCKET_PAGES = 4096


def daily_responses(api_pages: DataFrame) -> DataFrame:
    """One usable response per daily request, on the offset lattice."""
    daily = api_pages.where(F.col("route") == "daily")
    return one_per_request(counted_pages(daily)).where(
        (F.col("request_offset") >= 0) & (F.col("request_offset") % PAGE_SIZE == 0)
    )


def next_known_offset(known: DataFrame, page_size: int = PAGE_SIZE,
                      bucket_pages: int = BUCKET_PAGES) -> DataFrame:
    """Add ``next_o``: the next larger offset with a known total in the same harvest.

    A two-level ``lead``: offsets are grouped into buckets of
    ``bucket_pages`` pages, ordered within their bucket, and the last offset
    of a bucket takes the smallest offset of the next non-empty bucket
    (found by a ``lead`` over the few bucket minima).  No window holds more
    than one bucket, however long a single walk is.
    """
    span = page_size * bucket_pages
    staged = known.withColumn("bucket", F.floor(F.col("o") / F.lit(span)))
    within = F.lead("o").over(Window.partitionBy("harvest_id", "bucket").orderBy("o"))
    buckets = staged.groupBy("harvest_id", "bucket").agg(F.min("o").alias("first_o"))
    following = buckets.withColumn(
        "next_bucket_o", F.lead("first_o").over(Window.partitionBy("harvest_id").orderBy("bucket"))
    ).select("harvest_id", "bucket", "next_bucket_o")
    return (
        staged.withColumn("next_in_bucket", within)
        .join(following, ["harvest_id", "bucket"])
        .withColumn("next_o", F.coalesce("next_in_bucket", "next_bucket_o"))
        .drop("bucket", "next_in_bucket", "next_bucket_o")
    )


def offset_plan(api_pages: DataFrame, page_size: int = PAGE_SIZE,
                bucket_pages: int = BUCKET_PAGES) -> DataFrame:
    """Every offset each daily harvest had to request."""
    harvests = api_pages.where(F.col("route") == "daily").select("harvest_id").distinct()
    known = daily_responses(api_pages).where(F.col("total_results").isNotNull()).select(
        "harvest_id", F.col("request_offset").cast("long").alias("o"), F.col("total_results").alias("t")
    )
    lowest = F.ceil((F.col("t") - page_size) / page_size) * page_size
    steps = next_known_offset(known, page_size, bucket_pages).withColumn(
        "stop", F.greatest(F.col("o"), lowest)
    )
    ends = F.col("next_o").isNull() | (F.col("stop") < F.col("next_o"))
    stops = steps.groupBy("harvest_id").agg(
        F.min(F.when(ends, F.col("stop"))).alias("stop"), F.min("o").alias("first_known")
    )
    last = F.when(F.col("first_known") == 0, F.col("stop")).otherwise(F.lit(0))
    plan = harvests.join(stops, "harvest_id", "left").withColumn(
        "last", F.coalesce(last, F.lit(0)).cast("int")
    )
    return plan.select(
        "harvest_id",
        F.explode(F.sequence(F.lit(0), F.col("last"), F.lit(page_size))).alias("request_offset"),
    )


def offset_coverage(api_pages: DataFrame) -> DataFrame:
    """Planned daily offsets without a usable response, with their last status."""
    plan = offset_plan(api_pages)
    got = daily_responses(api_pages).select("harvest_id", "request_offset").distinct()
    missing = plan.join(got, ["harvest_id", "request_offset"], "left_anti")
    daily = api_pages.where(F.col("route") == "daily")
    last = daily.groupBy("harvest_id", "request_offset").agg(
        F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("last_status")
    )
    update = daily.groupBy("harvest_id").agg(F.min("update_from").alias("update_from"))
    return (
        missing.join(last, ["harvest_id", "request_offset"], "left")
        .join(update, "harvest_id", "left")
        .select("harvest_id", "request_offset", "update_from", "last_status")
    )


def refetch_plan(api_pages: DataFrame) -> DataFrame:
    """Every request a harvester still owes, from both paging routes.

    Unfinished cursor chains are resumed from their last cursor; daily walks
    re-request the planned offsets that have no usable response.
    """
    cursors = backfill_resume_points(api_pages).select(
        F.lit("backfill").alias("route"), "harvest_id", "update_from",
        F.col("resume_cursor").alias("request_cursor"), F.lit(None).cast("int").alias("request_offset"),
    )
    pages = offset_coverage(api_pages).select(
        F.lit("daily").alias("route"), "harvest_id", "update_from",
        F.lit(None).cast("string").alias("request_cursor"), "request_offset",
    )
    return cursors.unionByName(pages)

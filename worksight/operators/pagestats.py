"""Counts over landed responses: per harvest, and against the stored corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksight.operators.versions import has_doi
from worksight.sources.pages import (
    REQUEST_KEYS,
    counted_pages,
    explode_items,
    n_items,
    one_per_request,
    usable_pages,
    with_envelope,
)


def request_items(api_pages: DataFrame) -> DataFrame:
    """One usable response per request with its harvest, update day and item count."""
    return one_per_request(counted_pages(api_pages)).select(
        "harvest_id", "route", "update_from", "n_items"
    )


def batch_counts(api_pages: DataFrame) -> DataFrame:
    """Per harvest: usable requests and the works they delivered (0 when none)."""
    harvests = api_pages.groupBy("harvest_id").agg(
        F.min("route").alias("route"), F.min("update_from").alias("update_from")
    )
    counts = request_items(api_pages).groupBy("harvest_id").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("n_items").cast("bigint").alias("n_items")
    )
    return harvests.join(counts, "harvest_id", "left").select(
        "harvest_id",
        "route",
        "update_from",
        F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
    )


def ingest_reconcile(api_pages: DataFrame, flat_works: DataFrame) -> DataFrame:
    """Per update day: works in landed responses against rows in the corpus.

    Both sides are aggregated to one row per day before the full outer
    join, so the join itself is tiny.
    """
    harvested = (
        request_items(api_pages)
        .groupBy(F.col("update_from").alias("update_date"))
        .agg(F.sum("n_items").cast("bigint").alias("page_items"))
    )
    days = api_pages.select(F.col("update_from").alias("update_date")).where(
        F.col("update_date").isNotNull()
    ).distinct()
    stored = (
        flat_works.where(F.col("update_date").isNotNull())
        .groupBy("update_date")
        .agg(F.count(F.lit(1)).alias("corpus_rows"))
    )
    joined = days.join(harvested, "update_date", "left").join(stored, "update_date", "full")
    page = F.coalesce("page_items", F.lit(0)).cast("bigint")
    rows = F.coalesce("corpus_rows", F.lit(0)).cast("bigint")
    return joined.select(
        "update_date", page.alias("page_items"), rows.alias("corpus_rows"), (rows - page).alias("difference")
    )


def harvest_throughput(api_pages: DataFrame) -> DataFrame:
    """Per route and hour of fetch time: responses, failures, and the requests and works they brought.

    A request counts once, in the hour of its first usable response, so a response
    landed twice adds no work.  Both counts are taken from narrow rows, without
    the works themselves.
    """
    time = F.col("fetched_at")
    into_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time), F.date_part(F.lit("SECOND"), time))
    pages = with_envelope(api_pages).select(
        "route", *REQUEST_KEYS, "page_id", "fetched_at", "http_status", (time - into_hour).alias("hour"),
        ((F.col("http_status") == 200) & F.col("parsed")).alias("usable"), n_items(F.col("items")).alias("n_items"))
    responses = pages.groupBy("route", "hour").agg(
        F.count(F.lit(1)).alias("n_responses"), F.count_if(~F.col("usable")).alias("n_failed"),
        F.count_if(F.col("http_status") == 429).alias("n_rate_limited"))
    first = F.min_by(F.struct("hour", "n_items"), F.struct("fetched_at", "page_id"))
    answered = pages.where("usable").groupBy("route", *REQUEST_KEYS).agg(first.alias("first")).groupBy(
        "route", F.col("first.hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("first.n_items").alias("n_works"))
    return responses.join(answered, ["route", "hour"], "left").fillna(0, ["n_pages", "n_works"])


def stale_works(api_pages: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Works whose newest harvested response is newer than their newest stored version.

    Both sides are cut down to a row per DOI before they meet.  ``page_id`` is the
    first response to load the missed update from.
    """
    works = explode_items(usable_pages(api_pages), ["page_id", "update_from"]).select(
        F.col("item.DOI").alias("doi"), "page_id", "update_from").where(has_doi(F.col("doi")))
    newest = F.max(F.struct("update_from", (-F.col("page_id")).alias("order")))
    harvested = works.groupBy("doi").agg(newest.alias("newest"))
    stored = stored_versions.where(has_doi(F.col("doi"))).groupBy("doi").agg(
        F.max("update_date").alias("stored_update"), F.lit(True).alias("is_stored"))
    return harvested.join(stored, "doi", "left").select(
        "doi", F.col("newest.update_from").alias("harvested_update"), (-F.col("newest.order")).alias("page_id"),
        "stored_update", F.coalesce("is_stored", F.lit(False)).alias("is_stored"),
    ).where(F.col("stored_update").isNull() | (F.col("stored_update") < F.col("harvested_update")))

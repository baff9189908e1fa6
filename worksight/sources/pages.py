"""Landed API responses: syntax check, envelope decoding and request identity.

A *request* is what the harvester asked for: ``(harvest_id, request_cursor)``
for cursor paging (backfill) and ``(harvest_id, request_offset)`` for offset
paging (daily).  The same response can land twice under two ``page_id``s and
a failed request is usually retried, so most operators first keep one usable
response per request.

A body is *usable* when the HTTP status is 200 and the body parses as one
JSON object.  JSON is parsed on the executors with ``from_json`` and an
explicit schema; unknown keys are skipped by the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksight import schemas

STRICT = {"allowSingleQuotes": "false"}
REQUEST_KEYS = ["harvest_id", "request_cursor", "request_offset"]


def parses_as_object(body: Column) -> Column:
    """True when ``body`` is exactly one syntactically valid JSON object; NULL is false.

    The body is parsed as the first of two objects in an array, whose fields
    are all skipped: truncated text, HTML, a byte-order mark, a bare array or
    scalar, and text after the object (a second object, a closing bracket,
    trailing junk) all fail, while white space around the object is allowed.
    """
    probe = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), schemas.SYNTAX_PROBE, STRICT)
    return F.coalesce(F.array_size(probe) == 2, F.lit(False))


def decode_envelope(body: Column) -> Column:
    """The typed ``message`` of a response (items, next-cursor, total-results)."""
    return F.from_json(body, schemas.PAGE, STRICT)["message"]


def each_item(items: Column) -> Column:
    """Works from an array of their JSON texts; an element that is no object has no fields.

    Decoding a whole array at once gives NULL if any element is no object,
    so this is the fallback that keeps the others.
    """
    return F.transform(items, lambda item: F.from_json(item, schemas.WORK, STRICT))


def items_of(message: Column, body: Column) -> Column:
    """The works of a decoded ``message``, one by one from ``body`` where some are no objects."""
    texts = F.from_json(body, "message struct<items: array<string>>", STRICT)["message"]["items"]
    return F.coalesce(message["items"], each_item(texts))


def with_envelope(pages: DataFrame) -> DataFrame:
    """Add ``parsed`` and, for parsed bodies, ``items``, ``next_cursor`` and ``total_results``."""
    parsed = parses_as_object(F.col("body"))
    return (
        pages.withColumn("parsed", parsed)
        .withColumn("_m", F.when(F.col("parsed"), decode_envelope(F.col("body"))))
        .withColumn("items", F.when(F.col("parsed"), items_of(F.col("_m"), F.col("body"))))
        .withColumn("next_cursor", F.col("_m")["next-cursor"])
        .withColumn("total_results", F.col("_m")["total-results"])
        .drop("_m")
    )


def usable_pages(pages: DataFrame) -> DataFrame:
    """HTTP 200 responses whose body parses, with their decoded envelope in its place."""
    return with_envelope(pages.where(F.col("http_status") == 200)).where(F.col("parsed")).drop(
        "parsed", "body")


def first_usable_pages(pages: DataFrame) -> DataFrame:
    """One usable response per request (smallest ``page_id``), its works in place of the body.

    Responses are chosen by their ids alone: the works of copies are neither
    decoded nor moved.  Ids must tell the landed responses apart.
    """
    answered = pages.where(F.col("http_status") == 200)
    first = (
        answered.where(parses_as_object(F.col("body")))
        .groupBy(*REQUEST_KEYS)
        .agg(F.min("page_id").alias("page_id"))
        .select("page_id")
    )
    message = decode_envelope(F.col("body"))
    return answered.join(first, "page_id", "left_semi").withColumn(
        "items", items_of(message, F.col("body"))).drop("body")


def counted_pages(pages: DataFrame) -> DataFrame:
    """Usable responses with the number of their works in place of the works."""
    return usable_pages(pages).withColumn("n_items", n_items(F.col("items"))).drop("items")


def one_per_request(pages: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Keep the first response of each request by ``order`` (default: smallest ``page_id``).

    An aggregation, not a window: ``min_by`` combines a request's copies in
    each task before the shuffle, so even a request landed a great many
    times never gathers its copies in one task.  NULL cursors and offsets
    group together, as the other key of the route is always NULL.
    """
    order = order or ["page_id"]
    rest = [c for c in pages.columns if c not in REQUEST_KEYS]
    first = F.min_by(F.struct(*rest), F.struct(*order)).alias("_first")
    kept = pages.groupBy(*REQUEST_KEYS).agg(first)
    return kept.select(*REQUEST_KEYS, *[F.col("_first")[c].alias(c) for c in rest]).select(
        *pages.columns
    )


def n_items(items: Column) -> Column:
    """Number of works on a page; 0 when ``items`` is missing."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("int")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Every HTTP 200 response with its envelope fields (NULL when it does not parse)."""
    env = with_envelope(pages.where(F.col("http_status") == 200))
    parsed = F.col("parsed")
    return env.select(
        "page_id",
        "harvest_id",
        parsed.alias("parsed"),
        F.when(parsed, n_items(F.col("items"))).alias("n_items"),
        F.when(parsed, F.col("next_cursor")).alias("next_cursor"),
        F.when(parsed, F.col("total_results")).alias("total_results"),
    )


def explode_items(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per work on a page: ``keep`` columns, ``item_index`` and ``item``."""
    return pages.select(*keep, F.posexplode("items").alias("item_index", "item")).withColumn(
        "item_index", F.col("item_index").cast("int")
    )


def page_items(pages: DataFrame) -> DataFrame:
    """Raw work fields of every usable response, under each ``page_id`` it landed as."""
    items = explode_items(usable_pages(pages), ["page_id"])
    it = F.col("item")
    return items.select(
        "page_id",
        "item_index",
        it["DOI"].alias("doi"),
        it["title"].alias("title"),
        F.when(it["author"].isNotNull(), F.size(it["author"])).alias("n_authors"),
        it["abstract"].alias("abstract"),
        it["created"]["date-time"].alias("created_date_time"),
        it["created"]["date-parts"].alias("created_date_parts"),
    )


def page_dedup(pages: DataFrame) -> DataFrame:
    """One HTTP 200 response per request (earliest fetch, then smallest id), with copy count."""
    ok = pages.where(F.col("http_status") == 200)
    kept = ok.groupBy(*REQUEST_KEYS).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min_by(F.struct("page_id", "route", "fetched_at"), F.struct("fetched_at", "page_id")).alias("k"),
    )
    return kept.select(
        F.col("k.page_id").alias("page_id"), "harvest_id", F.col("k.route").alias("route"),
        "request_cursor", "request_offset", F.col("k.fetched_at").alias("fetched_at"), "n_copies",
    )


def failed_pages(pages: DataFrame) -> DataFrame:
    """Responses that failed or do not parse, and whether a usable retry exists.

    The retry lookup is an aggregate per request (did any response parse?)
    joined back on the request key with NULL-safe equality.
    """
    env = pages.select(
        *REQUEST_KEYS,
        "page_id",
        "http_status",
        (F.col("http_status") == 200).alias("_ok_status"),
        parses_as_object(F.col("body")).alias("_parsed"),
    )
    usable = (
        env.where(F.col("_ok_status") & F.col("_parsed"))
        .select(*REQUEST_KEYS)
        .distinct()
        .withColumn("recovered", F.lit(True))
    )
    failed = env.where(~(F.col("_ok_status") & F.col("_parsed"))).withColumn(
        "reason", F.when(F.col("_ok_status"), F.lit("unparseable")).otherwise(F.lit("http"))
    )
    cond = [failed[k].eqNullSafe(usable[k]) for k in REQUEST_KEYS]
    joined = failed.join(usable, cond, "left")
    return joined.select(
        failed["page_id"],
        failed["harvest_id"],
        failed["http_status"],
        "reason",
        F.coalesce(usable["recovered"], F.lit(False)).alias("recovered"),
    )

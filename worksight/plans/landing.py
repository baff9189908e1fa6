"""Everything that landed, in one stored corpus that can be brought up to date again and again.

A store is a folder: ``corpus`` holds the works of all three routes, and
``quarantine`` lists the dump files and responses that cannot be read.  What is
stored tells what need not be stored again: a dump file by its content, a
response by the request it answers.  So a run after a failure, or one over the
same input, adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksight.functions.dates import period_label
from worksight.functions.text import mentions_phrase, tokenize
from worksight.plans import ingest
from worksight.plans.sentiment import dated_in_range, resolve_series_request


def store_landed(dump_files: DataFrame, api_pages: DataFrame, store_dir: str) -> None:
    """Add to the store what it lacks of the dump files' and responses' works."""
    corpus, quarantine = f"{store_dir}/corpus", f"{store_dir}/quarantine"
    ingest.run_snapshot_ingest(dump_files, f"{corpus}/snapshot", f"{quarantine}/files")
    ingest.append_harvested(api_pages, f"{corpus}/harvested", f"{quarantine}/pages")


def stored_corpus(spark: SparkSession, store_dir: str) -> DataFrame:
    """The typed works of the store, each file's in its newest version."""
    return ingest.typed_corpus(ingest.scan_landed(spark, f"{store_dir}/corpus"))


def series_by_route(corpus: DataFrame, lexicon: DataFrame, keyword: str, start, end, grain: str = "day") -> DataFrame:
    """A keyword's sentiment series, with the number of matching works that each route brought."""
    request = resolve_series_request(keyword, start, end, grain)
    matched = dated_in_range(corpus, request.start, request.end).where(
        mentions_phrase(F.col("abstract"), list(request.tokens)))
    words = matched.select(period_label(F.col("day"), grain).alias("period"), "route",
                           F.posexplode(tokenize(F.col("abstract"))).alias("pos", "word"))
    # A work counts at its first word; works that match have one.
    first = F.col("pos") == 0
    n_docs = F.count_if(first)
    return words.join(lexicon.select("word", "weight"), "word", "left").groupBy("period").agg(
        n_docs.alias("n_docs"),
        (F.coalesce(F.sum("weight"), F.lit(0)) / n_docs).alias("sentiment"),
        *(F.count_if(first & (F.col("route") == route)).alias(f"n_{route}")
          for route in ("snapshot", "backfill", "daily")),
    ).orderBy("period")

"""A stored index of sentiment per word and creation day, for answers by lookup.

Scanning the corpus for every keyword takes too long for a page that waits for
its chart.  The index holds, for each word and day, how many works mention the
word and the sum of their scores; any one-word series over any dates and grain is
a sum of a few of its rows.

The index is stored in shelves by a hash of the word and sorted by word within
their files, so a lookup opens one shelf and skips its row groups without the
word.  Counts and sums add up, so works that land later are indexed alone and
their rows appended; :func:`rebuild` merges what has piled up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksight.functions.dates import period_label
from worksight.plans.sentiment import dated_tokens, resolve_series_request

SHELVES = 256
INDEX_SCHEMA = "word string, creation_date date, n_docs bigint, total_score bigint, shelf int"


def keyword_index(flat_works: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per word and creation day: works that mention the word, and the sum of their scores."""
    # The row id serves one grouping and is never joined on.
    rows = dated_tokens(flat_works).withColumn("row", F.monotonically_increasing_id())
    scored = (
        rows.select("row", "day", F.explode("tokens").alias("word"))
        .join(lexicon.select("word", "weight"), "word", "left")
        .groupBy("row", "day")
        .agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("score"), F.collect_set("word").alias("words"))
    )
    return (
        scored.select(F.explode("words").alias("word"), F.col("day").alias("creation_date"), "score")
        .groupBy("word", "creation_date")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("score").alias("total_score"))
    )


def shelf_of(word: Column, shelves: int = SHELVES) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(shelves)).cast("int")


def store(index: DataFrame, path: str, shelves: int = SHELVES) -> None:
    """Append ``index`` to the one at ``path``; every index there must have the same number of shelves."""
    (
        index.withColumn("shelf", shelf_of(F.col("word"), shelves))
        .hint("rebalance", "shelf")
        .sortWithinPartitions("shelf", "word", "creation_date")
        .write.mode("append").partitionBy("shelf").parquet(path)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The stored index, in whatever parts it was appended."""
    return _merged(spark.read.schema(INDEX_SCHEMA).parquet(path))


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("word", "creation_date").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("total_score").alias("total_score"))


def rebuild(spark: SparkSession, path: str, new_path: str, shelves: int = SHELVES) -> None:
    """Write the index at ``path`` to ``new_path`` with one row per word and day."""
    store(read_index(spark, path), new_path, shelves)


def stored_rows(spark: SparkSession, path: str, word: str, shelves: int = SHELVES) -> DataFrame:
    """The stored rows of one word, from its shelf alone."""
    # The shelf is worked out before the read, so that Spark lists no other.
    shelf = spark.range(1).select(shelf_of(F.lit(word), shelves)).first()[0]
    return spark.read.schema(INDEX_SCHEMA).parquet(path).where((F.col("shelf") == shelf) & (F.col("word") == word))


def look_up(spark: SparkSession, path: str, keyword: str, start, end, grain: str = "day",
            shelves: int = SHELVES) -> DataFrame:
    """The sentiment series of a one-word keyword, from the stored index."""
    request = resolve_series_request(keyword, start, end, grain)
    if len(request.tokens) > 1:
        raise ValueError(f"the index holds single words, not {keyword!r}")
    rows = stored_rows(spark, path, request.tokens[0], shelves).where(
        F.col("creation_date").between(F.lit(request.start), F.lit(request.end)))
    sums = rows.groupBy(period_label(F.col("creation_date"), grain).alias("period")).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("total_score").alias("total"))
    return sums.select("period", "n_docs", (F.col("total") / F.col("n_docs")).alias("sentiment")).orderBy("period")

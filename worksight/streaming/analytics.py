"""The keyword sentiment series and the word cloud, kept current as rows land.

Both are one streaming aggregation whose state holds one row per period
(series) or per word (cloud).  No watermark is set, because a row landing
today can carry a creation date decades old and must still update its
period.  The dashboard's refresh intervals are the default triggers.

* The series runs in complete mode: it has at most one row per day of its
  range, and every trigger stores the whole series as a new version.
* The cloud runs in update mode: a trigger sees only the words whose counts
  changed.  Counts never fall, so a word whose count did not change cannot
  overtake the words ranked above it; the new top k is therefore the top k
  of the previous cloud and the changed words.  Each trigger costs the
  changed words, not the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from worksight.functions.dates import period_label
from worksight.functions.text import mentions_phrase, tokenize
from worksight.plans.sentiment import dated_in_range, resolve_series_request
from worksight.plans.words import CLOUD_SIZE, top_words, words_of
from worksight.streaming import runner, sinks

SERIES_REFRESH = "10 minutes"
CLOUD_REFRESH = "20 minutes"

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("n_docs", T.LongType()),
        T.StructField("sentiment", T.DoubleType()),
    ]
)
CLOUD_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("freq", T.LongType())]
)


def series_aggregate(rows: DataFrame, lexicon: DataFrame, keyword: str, start, end,
                     grain: str = "day") -> DataFrame:
    """Running per-period totals of a keyword series over a stream of rows.

    One aggregation over the exploded tokens: ``pos = 0`` counts each
    matching row once, so no per-row aggregate (unsupported before another
    streaming aggregate) is needed.
    """
    req = resolve_series_request(keyword, start, end, grain)
    dated = dated_in_range(rows, req.start, req.end)
    matched = dated.where(mentions_phrase(F.col("abstract"), list(req.tokens)))
    exploded = matched.select(
        period_label(F.col("day"), req.grain).alias("period"),
        F.posexplode(tokenize(F.col("abstract"))).alias("pos", "word"),
    )
    joined = exploded.join(lexicon.select("word", "weight"), "word", "left")
    return joined.groupBy("period").agg(
        F.count_if(F.col("pos") == 0).alias("n_docs"),
        F.coalesce(F.sum("weight"), F.lit(0)).alias("total"),
    )


def _store_series(out_dir: str):
    def run(totals: DataFrame, batch_id: int) -> None:
        series = totals.select(
            "period", "n_docs", (F.col("total") / F.col("n_docs")).alias("sentiment")
        )
        # Gathered first and sorted once: one task would otherwise hold a sorter for every partition.
        sinks.write_batch(series.repartition(1).sortWithinPartitions("period"), out_dir, batch_id)

    return run


def start_sentiment_series(rows: DataFrame, lexicon: DataFrame, keyword: str, start, end,
                           out_dir: str, checkpoint_dir: str, grain: str = "day",
                           every: str | None = SERIES_REFRESH) -> StreamingQuery:
    """Keep a keyword series current; each trigger stores the whole series."""
    totals = series_aggregate(rows, lexicon, keyword, start, end, grain)
    return runner.start(totals, _store_series(out_dir), checkpoint_dir, every, "complete")


def word_counts_aggregate(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Running occurrence counts of every non-stop abstract word."""
    return words_of(rows, "abstract", stop_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("freq")
    )


def _store_cloud(out_dir: str, k: int):
    def run(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        previous = sinks.read_newest(spark, out_dir, CLOUD_SCHEMA, before=batch_id)
        merged = previous.unionByName(changed.select("word", "freq")).groupBy("word").agg(
            F.max("freq").alias("freq")
        )
        sinks.write_batch(top_words(merged, k).coalesce(1), out_dir, batch_id)

    return run


def start_word_cloud(rows: DataFrame, stop_words: DataFrame, out_dir: str, checkpoint_dir: str,
                     k: int = CLOUD_SIZE, every: str | None = CLOUD_REFRESH) -> StreamingQuery:
    """Keep the top-``k`` word cloud current; each trigger stores the whole cloud."""
    counts = word_counts_aggregate(rows, stop_words)
    return runner.start(counts, _store_cloud(out_dir, k), checkpoint_dir, every, "update")


def read_series(spark, out_dir: str) -> DataFrame:
    """The newest stored series, in period order."""
    return sinks.read_newest(spark, out_dir, SERIES_SCHEMA).orderBy("period")


def read_cloud(spark, out_dir: str) -> DataFrame:
    """The newest stored word cloud, most frequent first."""
    return sinks.read_newest(spark, out_dir, CLOUD_SCHEMA).orderBy(F.desc("freq"), "word")

"""Approximate counts with bounded memory.

* The word cloud from a frequent-items sketch (``approx_top_k``): each task
  keeps at most ``max_items_tracked`` counters whatever the vocabulary size,
  and sketches merge.  A sketch tracking M items over N occurrences errs by
  about ``3.5 * N / M`` at most, so the default M = 65,536 keeps every
  estimate within 0.0001 N of the true count.
* Distinct works per update day from HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksight.operators.versions import has_doi
from worksight.plans.words import CLOUD_SIZE, words_of

MAX_ITEMS_TRACKED = 65_536
DISTINCT_RSD = 0.01


def approx_top_words(flat_works: DataFrame, stop_words: DataFrame, k: int = CLOUD_SIZE,
                     max_items_tracked: int = MAX_ITEMS_TRACKED) -> DataFrame:
    """About the ``k`` most frequent non-stop abstract words, with estimated counts."""
    occurrences = words_of(flat_works, "abstract", stop_words)
    top = occurrences.agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return (
        top.select(F.explode("top").alias("t"))
        .select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("freq"))
        .orderBy(F.desc("freq"), "word")
    )


def approx_distinct_dois(flat_works: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-empty DOIs (exact spelling) per update day."""
    doi = F.col("doi")
    return (
        flat_works.where(F.col("update_date").isNotNull())
        .groupBy("update_date")
        .agg(F.approx_count_distinct(F.when(has_doi(doi), doi), rsd).cast("double").alias("est_dois"))
    )

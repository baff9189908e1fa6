"""Similarly spelled corpus words for the words that users ask about.

Keywords match exactly, so a typing error or a missing accent finds nothing.
Words up to two edits apart are found by equi-joins, never by comparing all words:

* Two short words that near share a text that is left after taking out at most
  two letters of each.
* Longer words have too many such texts.  Split into three parts, one part of the
  one word stands in the other, at most two places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worksight.functions.text import tokenize

EDITS = 2
# Up to this length letters are taken out.
SHORT = 16


def _one_less(word: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def _shortened(word: Column) -> Column:
    """``word`` with none, one and two letters taken out."""
    once = F.array_distinct(_one_less(word))
    twice = F.flatten(F.transform(once, lambda w: F.when(w != "", _one_less(w)).otherwise(F.array().cast("array<string>"))))
    return F.array_distinct(F.concat(F.array(word), once, twice))


def _part(word: Column, length: Column, i: int, shift: int = 0) -> Column:
    """Key of third ``i`` of words of ``length``, as found ``shift`` places on in ``word``."""
    size = F.floor(length / (EDITS + 1)).cast("int")
    start = size * i + 1 + shift
    taken = size if i < EDITS else length - size * EDITS
    return F.when(start >= 1, F.concat_ws("/", length, F.lit(i), F.substring(word, start, taken)))


def _keys(word: Column, asked: bool) -> Column:
    n = F.length(word)
    if asked:
        parts = [_part(word, n + d, i, shift) for d in range(-EDITS, EDITS + 1) for i in range(EDITS + 1)
                 for shift in range(-EDITS, EDITS + 1)]
    else:
        parts = [_part(word, n, i) for i in range(EDITS + 1)]
    none = F.array().cast("array<string>")
    # Words of nearly SHORT letters have both kinds of keys, as their partners may be longer.
    return F.concat(F.when(n <= SHORT, _shortened(word)).otherwise(none),
                    F.when(n > SHORT - EDITS, F.array_distinct(F.array_compact(F.array(*parts)))).otherwise(none))


def keyword_suggestions(checked: DataFrame, flat_works: DataFrame, stop_words: DataFrame, k: int = 3) -> DataFrame:
    """Per word of the valid requests, the ``k`` nearest other corpus words, ranked.

    Ties go to the word found in more abstracts, then by code points.
    """
    asked = checked.where("valid").select(F.explode("keyword_tokens").alias("asked_word")).distinct()
    found = flat_works.select(F.explode(F.array_distinct(tokenize(F.col("abstract")))).alias("suggestion"))
    corpus = found.groupBy("suggestion").agg(F.count(F.lit(1)).alias("n_docs")).join(
        stop_words.select(F.col("word").alias("suggestion")), "suggestion", "left_anti")
    pairs = asked.select("asked_word", F.explode(_keys(F.col("asked_word"), True)).alias("key")).join(
        corpus.select("suggestion", "n_docs", F.explode(_keys(F.col("suggestion"), False)).alias("key")), "key")
    near = pairs.where("asked_word != suggestion").select("asked_word", "suggestion", "n_docs").distinct().withColumn(
        "distance", F.levenshtein("asked_word", "suggestion", EDITS)).where("distance > 0")
    order = Window.partitionBy("asked_word").orderBy("distance", F.desc("n_docs"), "suggestion")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "asked_word", "rank", "suggestion", "distance", "n_docs")

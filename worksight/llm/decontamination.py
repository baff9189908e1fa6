"""Finding benchmark passages in training documents by winnowed fingerprints.

A passage counts as shared if ``SPAN`` consecutive words of a benchmark item
stand in a document; an item of fewer words must stand there as a whole.

Winnowing: the fingerprint of a span is the smallest hash among its
``GRAM``-word runs.  Equal spans have equal fingerprints, so every shared span
is found.  Documents look their fingerprints up in a Bloom filter of the
benchmark's, and only spans that pass leave the row to be joined and extended
to the whole span.  Items shorter than a span use their smallest word hash in
the same way.  Spans are compared by 64-bit hash.

Null and empty texts have no words and are never hit.  Rows that repeat an id
with another text are judged apart, and repeated rows are returned as often as
they came.  A benchmark without words hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksight.llm import bloom
from worksight.llm.expressions import bind, stored, text_key, windows, words

SPAN = 13
GRAM = 8
# A document is contaminated if at least one word in this many is hit.
HIT_SHARE = 20

HITS = "array<struct<start:int,length:int,span:bigint>>"


def _fingerprints(tokens: Column) -> Column:
    """The smallest run hash of each full span of ``tokens``, by start."""
    # Hashes of 2, 4 and 8 words, each made from two of the former.
    double = lambda grams, step: F.transform(
        grams, lambda g, i: F.xxhash64(g, F.get(grams, i + step)))
    grams = bind(double(tokens, 1), lambda two: bind(double(two, 2), lambda four: double(four, 4)))
    full = bind(grams, lambda g: F.slice(g, 1, F.greatest(F.size(g) - (GRAM - 1), F.lit(0))))
    return bind(full, lambda g: windows(g, SPAN - GRAM + 1, F.least))


def benchmark_spans(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each distinct span: ``span`` hash, ``length``, fingerprint, its place, and the item ids."""
    tokens = items.select(items[id_col].cast("string").alias("item"),
                          words(items[text_col]).alias("w")).where(F.size("w") > 0)
    hashed = lambda run: F.xxhash64(run)
    long_items = tokens.where(F.size("w") >= SPAN).select(
        "item", F.explode(F.transform(_fingerprints(F.col("w")), lambda f, i: F.struct(
            hashed(F.slice("w", i + 1, SPAN)).alias("span"), F.lit(SPAN).alias("length"),
            f.alias("fingerprint"), F.lit(0).alias("place")))).alias("s"))
    lowest = lambda h: F.array_min(h)
    short_items = tokens.where(F.size("w") < SPAN).select(
        "item", bind(F.transform("w", lambda w: F.xxhash64(w)), lambda h: F.struct(
            hashed(F.col("w")).alias("span"), F.size("w").alias("length"),
            lowest(h).alias("fingerprint"),
            (F.array_position(h, lowest(h)) - 1).cast("int").alias("place"))).alias("s"))
    return (
        long_items.unionByName(short_items).select("item", "s.*")
        .groupBy("span", "length", "fingerprint", "place")
        .agg(F.collect_set("item").alias("items"))
    )


def _candidates(tokens: Column, spans: DataFrame) -> Column:
    """Spans of ``tokens`` whose fingerprint the benchmark may hold."""
    whole = bloom.build(spans.where(F.col("length") == SPAN), "fingerprint")
    at = lambda start, length: F.struct(
        start.cast("int").alias("start"), F.lit(length).alias("length"),
        F.xxhash64(F.slice(tokens, start + 1, length)).alias("span"))
    found = F.filter(
        F.transform(_fingerprints(tokens), lambda f, i: F.when(whole.may_contain(f), at(i, SPAN))),
        lambda hit: hit.isNotNull()).cast(HITS)
    # At most SPAN * SPAN / 2 pairs of length and place, whatever the benchmark's size.
    short = spans.where(F.col("length") < SPAN)
    for length, place in sorted(map(tuple, short.select("length", "place").distinct().collect())):
        same = (F.col("length") == length) & (F.col("place") == place)
        lowest = bloom.build(short.where(same), "fingerprint")
        begins = lambda i, n=length, p=place: (i >= p) & (i - p + n <= F.size(tokens))
        found = F.concat(found, F.filter(
            F.transform(tokens, lambda w, i: F.when(
                lowest.may_contain(F.xxhash64(w)) & begins(i), at(i - place, length))),
            lambda hit: hit.isNotNull()).cast(HITS))
    return found


def _covered(hits: Column) -> Column:
    """Number of words inside any of the sorted (start, length) hits."""
    end = lambda hit: (hit["start"] + hit["length"]).cast("long")
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(hits, zero, lambda acc, hit: F.struct(
        F.greatest(acc["end"], end(hit)).alias("end"),
        (acc["n"] + F.greatest(end(hit) - F.greatest(acc["end"], hit["start"]), F.lit(0)))
        .alias("n")), lambda acc: acc["n"])


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document ``n_words``, ``n_hit`` words, the ``items`` found, and ``contaminated``.

    ``text_key`` tells apart different texts under one id.
    """
    spans = stored(benchmark_spans(items), "benchmark-spans")
    found = docs.select(
        docs[id_col].alias("id"), text_key(docs[text_col]).alias("text_key"),
        bind(words(docs[text_col]), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), _candidates(w, spans).alias("hits"))
        ).alias("found"))
    # The first row of each document also carries it as a row without a hit.
    hits = found.select("id", "text_key", "found.n_words", F.posexplode(F.concat(
        F.array(F.lit(None).cast(HITS[6:-1])), "found.hits")).alias("k", "hit"))
    key = ["span", "length"]
    per_doc = (
        hits.select("id", "text_key", "n_words", "k", "hit.*").join(spans.select(*key, "items"), key, "left")
        .groupBy("id", "text_key")
        .agg(F.max("n_words").alias("n_words"),
             F.count(F.when(F.col("k") == 0, 1)).alias("copies"),
             F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "length"))).alias("at"),
             F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .withColumn("n_hit", _covered(F.array_sort("at")))
    )
    contaminated = (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))
    return per_doc.select(
        F.col("id").alias(id_col), "text_key", "n_words", "n_hit", "items",
        contaminated.alias("contaminated"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without its contaminated rows, all columns as they were."""
    bad = stored(contamination(docs, items, id_col, text_col).where("contaminated")
                 .select(F.col(id_col).alias("bad_id"), F.col("text_key").alias("bad_text")),
                 "contaminated")
    same = docs[id_col].eqNullSafe(bad["bad_id"]) & (text_key(docs[text_col]) == bad["bad_text"])
    return docs.join(bad, same, "left_anti")

"""Who writes the works: output, active years, co-authors and tone per author.

Names are compared exactly, as the corpus holds no other identity.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksight.functions.dates import parse_iso_date
from worksight.plans.sentiment import work_scores
from worksight.session import new_run_dir

# Pairs of authors that meet in one block, about, and the most classes of authors.
BLOCK_PAIRS = 4_000_000
MAX_CLASSES = 64


def _coauthors(teams: DataFrame) -> DataFrame:
    """Distinct other authors per author of ``teams``, one row per different ``names``.

    ``id`` is a hash of the author's name.  A team of a thousand authors has a million
    pairs, so pairs are never shuffled.  Authors fall into classes, and for every two
    classes each team sends its members there to one block, which counts whom the
    authors of the first class meet in the second.  This also spreads a prolific
    author's teams over many blocks.
    """
    path = new_run_dir(teams.sparkSession, "teams")
    teams.where(F.size("names") > 0).select(
        F.transform("names", lambda name: F.xxhash64(name)).alias("ids")).write.parquet(path)
    ids = teams.sparkSession.read.parquet(path)
    n_pairs = ids.agg(F.sum(F.size("ids").cast("double") ** 2)).first()[0] or 0.0
    n = min(MAX_CLASSES, max(4, math.ceil(math.sqrt(n_pairs / BLOCK_PAIRS))))
    members = lambda k: F.filter("ids", lambda x: F.pmod(x, F.lit(n)) == k)
    classes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.struct(
        k.alias("k"), members(k).alias("ids"))), lambda c: F.size(c["ids"]) > 0)
    one = ids.select(classes.alias("classes")).select("classes", F.explode("classes").alias("one"))
    blocks = one.select("one", F.explode("classes").alias("other")).select(
        (F.col("one.k") * n + F.col("other.k")).alias("block"), F.col("one.ids").alias("authors"),
        F.col("other.ids").alias("others")).repartition(n * n, "block")
    met = blocks.select("block", F.explode("authors").alias("id"), "others").groupBy("block", "id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("others")))).alias("n"))
    # Everyone also met themselves.
    return met.groupBy("id").agg((F.sum("n") - 1).alias("n_coauthors"))


def author_profiles(works: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per author named in ``works``, which hold one row per DOI.

    ``first_year`` and ``last_year`` are NULL without a real creation date,
    ``sentiment`` is NULL without an abstract.
    """
    names = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.split("authors", ", "), lambda name: F.trim(name)), lambda name: name != "")))
    signed = works.select("doi", names.alias("names"), F.year(parse_iso_date(F.col("creation_date"))).alias("year"))
    scores = work_scores(works.where(F.col("abstract") != ""), lexicon).select("doi", "score")
    profiles = signed.join(scores, "doi", "left").select(F.explode("names").alias("author"), "year", "score").groupBy(
        "author").agg(F.count(F.lit(1)).alias("n_works"), F.min("year").alias("first_year"),
                      F.max("year").alias("last_year"), F.avg("score").alias("sentiment"))
    met = _coauthors(signed.select("names").distinct())
    return profiles.join(met, F.xxhash64("author") == F.col("id")).select(
        "author", "n_works", "first_year", "last_year", "n_coauthors", "sentiment")

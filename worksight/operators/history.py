"""The corpus through time: when each stored version of a work was its latest one.

With the history stored, a chart can be drawn again as it stood on any past day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worksight.operators.versions import VERSION_ORDER, has_doi

STORED = ["title", "authors", "abstract", "creation_date", "route", "update_date", "source_file"]


def corpus_history(flat_works: DataFrame) -> DataFrame:
    """One row per DOI and span of time during which the same stored row was its latest version.

    A row takes over when it lands, unless a version with a later update day landed
    before it.  Spans are found on dates alone: a DOI has at most one row there per
    moment at which anything landed, however often it is stored.  Texts are
    grouped by DOI and moment, which spreads a DOI with very many versions.
    """
    rows = flat_works.where(has_doi(F.col("doi")))
    moments = rows.groupBy("doi", "landed_at").agg(F.max("update_date").alias("updated"))
    by_time = Window.partitionBy("doi").orderBy("landed_at")
    before = F.max("updated").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    spans = moments.withColumn("before", before).where("before IS NULL OR updated >= before").select(
        "doi", "landed_at", F.lead("landed_at").over(by_time).alias("valid_until"))
    latest = rows.groupBy("doi", "landed_at").agg(F.max(F.struct(*VERSION_ORDER)).alias("v"))
    return latest.join(spans, ["doi", "landed_at"]).select(
        "doi", F.col("landed_at").alias("valid_from"), "valid_until", *(F.col("v")[c].alias(c) for c in STORED))


def store_history(flat_works: DataFrame, path: str) -> None:
    """Write the history below ``path``, which must be new; versions still current lie apart."""
    corpus_history(flat_works).withColumn("current", F.col("valid_until").isNull()).write.partitionBy(
        "current").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("current")


def corpus_as_of(history: DataFrame, moment) -> DataFrame:
    """The latest version of every work as it stood at ``moment``."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_until").isNull() | (F.col("valid_until") > at)))

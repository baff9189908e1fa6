"""Stored versions of works: the latest one per DOI, copies and spellings.

The same DOI is stored once per harvest that delivered it, and one DOI can
hold a tenth of all rows.  Every operator here therefore aggregates with a
partial (map-side) step before the shuffle, so a hot DOI never brings its
rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksight.schemas import FLAT_WORK_COLUMNS

# Order of precedence between two versions of one DOI: latest update day
# (NULL oldest), then latest landing time, then the greatest remaining text.
VERSION_ORDER = [
    "update_date",
    "landed_at",
    "source_file",
    "title",
    "authors",
    "abstract",
    "creation_date",
    "route",
]


def has_doi(doi: Column) -> Column:
    """Rows that name a work: DOI neither NULL nor ''."""
    return doi.isNotNull() & (doi != F.lit(""))


def latest_per_doi(flat_works: DataFrame) -> DataFrame:
    """One row per non-empty DOI (compared exactly): its latest version.

    ``max`` over a struct compares field by field with NULL lowest, which
    is exactly the precedence of :data:`VERSION_ORDER`; as an aggregate it
    is combined map-side before the shuffle, unlike a window.
    """
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    latest = (
        flat_works.where(has_doi(F.col("doi")))
        .groupBy("doi")
        .agg(F.max(version).alias("v"))
    )
    return latest.select("doi", *[F.col("v")[c].alias(c) for c in VERSION_ORDER]).select(
        *FLAT_WORK_COLUMNS
    )


def exact_duplicate_rows(flat_works: DataFrame) -> DataFrame:
    """Groups of identical rows (NULL equal to NULL) stored more than once."""
    return (
        flat_works.groupBy(*FLAT_WORK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def doi_versions(flat_works: DataFrame) -> DataFrame:
    """Per DOI: stored rows, distinct update days, first/last update, routes, titles."""
    return (
        flat_works.where(has_doi(F.col("doi")))
        .groupBy("doi")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("update_date").alias("n_update_days"),
            F.min("update_date").alias("first_update"),
            F.max("update_date").alias("last_update"),
            F.countDistinct("route").alias("n_routes"),
            F.countDistinct("title").alias("n_titles"),
        )
    )


def doi_case_variants(flat_works: DataFrame) -> DataFrame:
    """DOIs stored under several spellings that differ only in letter case.

    Rows are first counted per exact spelling (partial aggregation absorbs
    the hot DOI), so the second grouping sees one row per spelling.
    """
    spellings = (
        flat_works.where(has_doi(F.col("doi")))
        .groupBy("doi")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("doi_lower", F.lower("doi"))
    )
    return (
        spellings.groupBy("doi_lower")
        .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_rows"))
        .where(F.col("n_spellings") >= 2)
    )

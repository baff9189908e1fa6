"""Update days that complete harvests cover, and the gaps between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worksight.operators.chains import chain_status
from worksight.operators.offsets import offset_coverage

# The first update day that the backfill harvests.
FIRST_DAY = dt.date(2021, 7, 1)


def days_of(ranges: DataFrame) -> DataFrame:
    """Each ``day`` from ``first`` to ``last``, once however many ranges hold it."""
    return ranges.where("first <= last").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("day")).distinct()


def runs_of_days(days: DataFrame) -> DataFrame:
    """Runs of consecutive days, as ``first`` and ``last``, with the sum of their ``begun``.

    All days pass one window: a calendar has few thousand, however much was harvested.
    """
    place = F.row_number().over(Window.orderBy("day"))
    return days.select("day", "begun", F.date_sub("day", place).alias("run")).groupBy("run").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.sum("begun").alias("begun")).drop("run")


def covered_ranges(api_pages: DataFrame) -> DataFrame:
    """Ranges of update days, one per complete harvest of either route."""
    chains = chain_status(api_pages).where("complete").select(
        F.col("update_from").alias("first"), F.coalesce("update_until", "update_from").alias("last"))
    walks = api_pages.where("route = 'daily'").groupBy("harvest_id").agg(F.min("update_from").alias("first"))
    whole = walks.join(offset_coverage(api_pages).select("harvest_id").distinct(), "harvest_id", "left_anti")
    return chains.unionByName(whole.select("first", F.col("first").alias("last")))


def update_day_gaps(api_pages: DataFrame, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Longest runs of update days since ``first_day`` that no complete harvest covers.

    The last day considered is the newest one that any harvest asked for.
    ``n_begun`` counts the days for which a harvest was begun but not completed.
    """
    calendar = api_pages.agg(F.lit(first_day).alias("first"), F.max("update_from").alias("last"))
    open_days = days_of(calendar).join(days_of(covered_ranges(api_pages)), "day", "left_anti")
    begun = api_pages.select(F.col("update_from").alias("day"), F.lit(1).alias("begun")).distinct()
    runs = runs_of_days(open_days.join(begun, "day", "left").withColumn("begun", F.coalesce("begun", F.lit(0))))
    return runs.select(
        F.col("first").alias("gap_start"), F.col("last").alias("gap_end"),
        (F.datediff("last", "first") + 1).alias("n_days"), F.col("begun").cast("int").alias("n_begun"))

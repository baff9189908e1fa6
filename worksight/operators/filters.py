"""Update-day filters over stored rows, as the API's update filters select."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_updated_range(rows: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows whose update day lies in ``[start, end]``; NULL days never match."""
    return rows.where(F.col("update_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filter_updated_since(rows: DataFrame, since: dt.date | str) -> DataFrame:
    """Rows updated on or after ``since``; NULL days never match."""
    return rows.where(F.col("update_date") >= F.lit(since).cast("date"))

"""Column helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksight.session import new_run_dir

# What separates words once A-Z are lower-cased: ASCII other than a-z and 0-9.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is evaluated once however often ``body`` names it.

    The optimizer may copy a column's definition to each place that uses it,
    also into a lambda, where it would run again for every array element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null gives an empty text."""
    text = F.coalesce(text, F.lit(""))
    all_ascii = F.length(text) == F.octet_length(text)
    mapped = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(all_ascii, F.lower(text)).otherwise(mapped)


def words(text: Column) -> Column:
    """Lower-cased words of ``text``: runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(text), WORD_GAP), "")


def text_key(text: Column) -> Column:
    """Hash that tells apart different texts under one id; null counts as an empty text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def windows(values: Column, length: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of each ``length`` consecutive elements; no element if there are fewer."""
    each = F.transform(values, lambda first, i: combine(
        first, *(F.get(values, i + k) for k in range(1, length))))
    return F.slice(each, F.lit(1), F.greatest(F.size(values) - (length - 1), F.lit(0)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the cluster's shared checkpoint folder and read back.

    This cuts the lineage, survives lost executors, and lets Spark choose
    joins by the table's real size.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

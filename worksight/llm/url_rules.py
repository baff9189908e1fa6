"""Allowing and blocking web pages by host and path.

A rule such as ``example.org/en/`` fits its host and all hosts below it where
the path starts with the rule's; the longest rule that fits decides.  Pages
without a rule are blocked if a part of their host name is a listed one.
Rules and names are looked up in filter cascades, so pages are never joined.

Urls that are null or have no ``://`` have an empty host and path; they fit no
rule and are allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksight.llm.expressions import bind
from worksight.llm.filter_cascade import FilterCascade

ADDRESS = "://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    found = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _keys(at: Column, below: Column, lengths: list[int]) -> Column:
    """Every rule that could fit, the longest first."""
    labels = F.split(at, r"\.")
    hosts = bind(labels, lambda x: F.transform(x, lambda _, i: F.array_join(
        F.slice(x, i + 1, F.size(x)), ".")))
    starts = F.filter(F.array(*(F.when(F.length(below) >= n, F.substring(below, 1, n))
                                for n in lengths)), lambda p: p.isNotNull())
    keys = bind(starts, lambda ps: F.flatten(F.transform(
        hosts, lambda h: F.transform(ps, lambda p: F.concat(h, p)))))
    ordered = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("k"))),
                           asc=False)
    return F.when(at != "", F.transform(ordered, lambda x: x["k"])).otherwise(
        F.array().cast("array<string>"))


def judge(pages: DataFrame, rules: dict[str, str], listed_names: list[str],
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page its id, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` maps a host with the start of a path to ``allow`` or ``block``.
    """
    spark = pages.sparkSession
    lengths = sorted({len(r) - r.index("/") for r in rules})
    parts = pages.select(pages[id_col].alias("id"), host(pages[url_col]).alias("host"),
                         path(pages[url_col]).alias("path"))
    keyed = parts.withColumn("keys", _keys(F.col("host"), F.col("path"), lengths))
    names = F.split("host", r"\.")
    table = lambda keys: spark.createDataFrame([(k,) for k in keys], "key string")
    universe = keyed.select(F.explode("keys").alias("key"))
    ruled = FilterCascade(table(rules), universe)
    blocking = FilterCascade(table([r for r, v in rules.items() if v == "block"]), universe)
    unwanted = FilterCascade(table(listed_names), parts.select(F.explode(names).alias("key")))
    rule = F.get(F.filter("keys", ruled.contains), F.lit(0))
    blocked = F.when(F.col("rule").isNotNull(), blocking.contains(F.col("rule"))).otherwise(
        F.exists(names, unwanted.contains))
    return keyed.withColumn("rule", rule).select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.when(blocked, "block").otherwise("allow").alias("verdict"))

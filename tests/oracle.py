"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["flat_works", "api_pages", "dump_files", "sentiment_requests", "lexicon", "stop_words",
          "stored_versions", "rated_abstracts"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, tables_dir: str, sql: str) -> str | None:
    """None when equal as multisets with the same column names, else a message."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.collect()
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} duckdb {cols}"
    a, b = multiset(got), multiset(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:3]
    only_duck = list((b - a).elements())[:3]
    return (f"{len(got)} spark rows vs {len(expected)} duckdb rows; "
            f"spark only {only_spark!r:.600}; duckdb only {only_duck!r:.600}")

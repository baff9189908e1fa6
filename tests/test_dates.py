"""Creation-date rules of the three routes and of the typed corpus."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from worksight.functions.dates import (
    date_from_iso,
    date_from_parts,
    date_from_text,
    parse_iso_date,
    period_label,
)

DATE_TEXT = [
    # (input, first dddd-dd-dd, valid ISO date-time)
    ("2021-03-04T05:06:07Z", "2021-03-04", "2021-03-04"),
    ("2021-03-04T23:30:00-05:00", "2021-03-04", "2021-03-04"),
    ("2021-03-04", "2021-03-04", "2021-03-04"),
    ("2021-02-30T00:00:00Z", "2021-02-30", ""),
    ("2021-03-04T25:00:00Z", "2021-03-04", ""),
    ("on 2021-03-04 ok", "2021-03-04", ""),
    ("2021-3-4", "", ""),
    ("20210304T050607Z", "", ""),
    ("2021-03-04 10:00:00", "2021-03-04", "2021-03-04"),
    ("2021-03-04T10:61:00Z", "2021-03-04", ""),
    (None, "", ""),
]


def test_date_text_rules(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in DATE_TEXT], "s string")
    got = df.select(date_from_text(F.col("s")), date_from_iso(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [(a, b) for _, a, b in DATE_TEXT]


DATE_PARTS = [
    ([[2021, 3, 4]], "2021-03-04"),
    ([[2020, 2, 29]], "2020-02-29"),
    ([[2021, 2, 30]], ""),
    ([[2021, 3]], ""),
    ([[0, 1, 1]], ""),
    ([[10000, 1, 1]], ""),
    ([[None]], ""),
    ([], ""),
    (None, ""),
]


def test_date_parts_rule(spark):
    df = spark.createDataFrame([(p,) for p, _ in DATE_PARTS], "p array<array<int>>")
    got = [r[0] for r in df.select(date_from_parts(F.col("p"))).collect()]
    assert got == [want for _, want in DATE_PARTS]


def test_parse_iso_date_and_labels(spark):
    rows = [("2021-03-04",), ("2021-02-30",), ("",), (None,), ("0000-01-01",), (" 2021-03-04",),
            ("2021-03-04T00:00",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("s"))).collect()]
    assert got == [dt.date(2021, 3, 4), None, None, None, None, None, None]
    one = spark.createDataFrame([(dt.date(1999, 7, 5), "month")], "d date, g string")
    labels = one.select(
        period_label(F.col("d"), "day"), period_label(F.col("d"), "month"),
        period_label(F.col("d"), "year"), period_label(F.col("d"), F.col("g")),
    ).first()
    assert tuple(labels) == ("1999-07-05", "1999-07", "1999", "1999-07")

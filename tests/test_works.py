"""Title, author and chart helpers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from worksight.functions.display import bar_value, cloud_weight, polarity
from worksight.functions.works import author_list, first_title


def test_first_title(spark):
    rows = [(["Main", "Alt"],), (["<i>E. coli</i>"],), ([],), (None,)]
    df = spark.createDataFrame(rows, "t array<string>")
    assert [r[0] for r in df.select(first_title(F.col("t"))).collect()] == [
        "Main", "<i>E. coli</i>", "", ""]


def test_author_list(spark):
    schema = "a array<struct<given:string,family:string,name:string>>"
    rows = [
        ([("Ana", "Ruiz", None), ("Bo", "Li", None)],),
        ([(None, "Ruiz", None)],),
        ([("Ana", None, None)],),
        ([(None, None, "A Consortium"), ("Bo", "Li", None)],),
        ([],),
        (None,),
    ]
    df = spark.createDataFrame(rows, schema)
    assert [r[0] for r in df.select(author_list(F.col("a"))).collect()] == [
        "Ana Ruiz, Bo Li", " Ruiz", "Ana ", " , Bo Li", "", ""]


def test_chart_values(spark):
    df = spark.createDataFrame([(0.5,), (0.0,), (-0.25,)], "v double")
    got = df.select(polarity(F.col("v")), bar_value(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [("positive", 0.5), ("positive", 0.01), ("negative", -0.25)]
    w = spark.createDataFrame([(2500,), (0,)], "f bigint").select(cloud_weight(F.col("f"))).collect()
    assert [r[0] for r in w] == [1.0, 0.0]
    assert not any(math.isnan(r[0]) for r in w)

"""The stored corpus of everything that landed, and the series answered from it."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pytest
from pagefixtures import body, page, pages_df, work

import worksight
from worksight.plans import landing
from worksight.sources.tables import read_table

PLANS = Path(worksight.__file__).parent / "plans"


def test_late_answer_is_added_alone(spark, scratch):
    item = lambda doi: work(doi, ["t"], "<jats:p>robust good</jats:p>", "2021-03-05T00:00:00Z", parts=[[2021, 3, 5]])
    cut = page(1, 1, "daily", offset=0, text=body([item("a")])[:40])
    good = page(2, 1, "daily", offset=0, text=body([item("a")]))
    none = spark.createDataFrame([], "path string, modification_time timestamp_ntz, length long, content binary")
    for rows in ([cut], [cut, good], [cut, good, page(3, 1, "daily", offset=0, text=good[-1])]):
        landing.store_landed(none, pages_df(spark, rows), scratch)
    lexicon = spark.createDataFrame([("good", 2)], "word string, weight int")
    series = landing.series_by_route(landing.stored_corpus(spark, scratch), lexicon, "Robust", "2021-01-01",
                                     dt.date(2021, 12, 31), "year")
    assert [tuple(r) for r in series.collect()] == [("2021", 1, 2.0, 0, 0, 1)]
    assert spark.read.parquet(f"{scratch}/quarantine/pages").count() == 1

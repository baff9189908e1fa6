"""The column rules on a table of texts with the values they must give.

The texts are made up for the test: markup, white space and dates as they go wrong.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from worksight.functions.dates import date_from_iso, date_from_parts, date_from_text
from worksight.functions.text import jats_paragraphs, strip_jats, tokenize

# text, without tags, paragraphs, words
MARKUP = [
    (None, "", "", []),
    ("", "", "", []),
    ("<jats:p>One</jats:p><jats:p>two</jats:p>", "Onetwo", "One\ntwo", ["onetwo"]),
    (" <jats:title>Abstract</jats:title><jats:p>The end</jats:p>\u3000", "AbstractThe end", "The end",
     ["abstractthe", "end"]),
    ('<jats:p id="x">kept out</jats:p>', "kept out", "", ["kept", "out"]),
    ("<jats:p>a\nb <jats:sub>2</jats:sub></jats:p>", "a\nb 2", "a\nb <jats:sub>2</jats:sub>", ["a", "b"]),
    ("<p>plain</p>", "<p>plain</p>", "", ["p", "plain", "p"]),
    ("<jats:p></jats:p>", "", "", []),
]
TEXT_DATES = {None: "", "": "", "on 2021-03-04T05:06Z": "2021-03-04", "2021-02-30": "2021-02-30",
              "1999-1-2": "", "12021-03-045": "2021-03-04"}
ISO_DATES = {"2021-03-04": "2021-03-04", "2021-03-04T05:06:07Z": "2021-03-04", "2021-02-30": "",
             "2021-03-04T23:30:00-05:00": "2021-03-04", "2021-03-04T25:00:00Z": "", "2020-02-29": "2020-02-29",
             "2021-03-04x05:06": "", "": ""}
PART_DATES = [([[2021, 3, 4]], "2021-03-04"), ([[2021, 2, 30]], ""), ([[2021, 3]], ""), ([[None]], ""),
              ([], ""), (None, ""), ([[999, 1, 1]], "0999-01-01"), ([[2021, 13, 1]], "")]


@pytest.mark.parametrize("text,bare,paragraphs,tokens", MARKUP)
def test_markup(spark, text, bare, paragraphs, tokens):
    row = spark.createDataFrame([(text,)], "t string").select(
        strip_jats(F.col("t")), jats_paragraphs(F.col("t")), tokenize(F.col("t"))).first()
    assert tuple(row) == (bare, paragraphs, tokens)


@pytest.mark.parametrize("rule,values", [(date_from_text, TEXT_DATES), (date_from_iso, ISO_DATES)])
def test_written_dates(spark, rule, values):
    rows = spark.createDataFrame([(v,) for v in values], "s string").select("s", rule(F.col("s"))).collect()
    assert dict(map(tuple, rows)) == values


def test_dates_in_parts(spark):
    rows = spark.createDataFrame([(p,) for p, _ in PART_DATES], "p array<array<int>>")
    assert [r[0] for r in rows.select(date_from_parts(F.col("p"))).collect()] == [d for _, d in PART_DATES]

"""Parameter checks, request validation and the one-job request answers."""

from __future__ import annotations

import datetime as dt

import pytest

from worksight import schemas
from worksight.plans import sentiment
from worksight.sources.tables import read_table


@pytest.mark.parametrize(
    "kw,start,end,grain",
    [(None, "2020-01-01", "2020-12-31", "day"), ("", "2020-01-01", "2020-12-31", "day"),
     ("¿?!", "2020-01-01", "2020-12-31", "day"), ("robust", None, "2020-12-31", "day"),
     ("robust", "2020-02-30", "2020-12-31", "day"), ("robust", "01/02/2020", "2020-12-31", "day"),
     ("robust", "2020-01-01", "2020-12-31", "week"), ("robust", "2020-01-01", "2020-12-31", "Month")],
)
def test_bad_arguments_fail_before_any_job(kw, start, end, grain):
    with pytest.raises(ValueError):
        sentiment.resolve_series_request(kw, start, end, grain)


def test_reversed_range_is_empty(spark, sf001):
    flat, lex = read_table(spark, sf001, "flat_works"), read_table(spark, sf001, "lexicon")
    assert sentiment.sentiment_series(flat, lex, "robust", "2024-12-31", "2015-01-01").count() == 0


def test_keyword_case_and_spaces_do_not_matter(spark, sf001):
    flat, lex = read_table(spark, sf001, "flat_works"), read_table(spark, sf001, "lexicon")
    a = sentiment.sentiment_series(flat, lex, "robust", "2015-01-01", "2024-12-31").collect()
    b = sentiment.sentiment_series(flat, lex, "  ROBUST ", dt.date(2015, 1, 1), "2024-12-31").collect()
    assert a == b and a


# Requests made up for the test, one per rule and order of checks.
REQUESTS = [
    (1, None, "2020-01-01", "2020-02-01", "day", "missing"),
    (2, "robust", "", "2020-02-01", "day", "missing"),
    (3, "¿?!", "2020-01-01", "2020-02-01", "day", "no_tokens"),
    (4, "¿?!", "bad", "2020-02-01", "week", "no_tokens"),
    (5, "robust", "30/06/2013", "2020-02-01", "day", "bad_date"),
    (6, "robust", "2015-02-30", "2020-02-01", "day", "bad_date"),
    (7, "robust", "2020-01-01", "2020-02-01", "week", "bad_grain"),
    (8, "robust", "2020-01-01", "2020-02-01", "Month", "bad_grain"),
    (9, "robust", "2021-08-26", "2021-03-20", "day", None),
    (10, "  Robust ", "2010-01-01", "2026-12-31", None, None),
    (11, "climate change", "2000-01-01", "2026-12-31", "year", None),
]


def requests_df(spark):
    rows = [(i, dt.datetime(2021, 7, 1), k, s, e, g) for i, k, s, e, g, _ in REQUESTS]
    return spark.createDataFrame(rows, schemas.SENTIMENT_REQUESTS)


def test_series_on_partitioned_corpus_prunes_years(spark, sf001, scratch):
    from worksight.plans import ingest

    flat, lex = read_table(spark, sf001, "flat_works"), read_table(spark, sf001, "lexicon")
    ingest.write_corpus(ingest.typed_corpus(flat), f"{scratch}/corpus")
    corpus = spark.read.parquet(f"{scratch}/corpus")
    series = sentiment.sentiment_series(corpus, lex, "robust", "2015-01-01", "2024-12-31")
    plan = series._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(creation_year" in plan
    assert series.collect() == sentiment.sentiment_series(flat, lex, "robust", "2015-01-01", "2024-12-31").collect()

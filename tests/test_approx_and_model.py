"""Approximations stay inside their error bounds; the model beats chance."""

from __future__ import annotations

from worksight.operators.versions import has_doi, latest_per_doi
from worksight.plans import approx, model
from worksight.sources.tables import read_table


def test_approx_distinct_dois_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    flat = read_table(spark, sf001, "flat_works")
    exact = {r.update_date: r.n for r in flat.where(F.col("update_date").isNotNull()).groupBy("update_date")
             .agg(F.countDistinct(F.when(has_doi(F.col("doi")), F.col("doi"))).alias("n")).collect()}
    got = {r.update_date: r.est_dois for r in approx.approx_distinct_dois(flat).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_model_held_out_accuracy(spark, sf001):
    latest = latest_per_doi(read_table(spark, sf001, "flat_works"))
    labelled = model.labelled_works(latest, read_table(spark, sf001, "lexicon"))
    assert model.held_out_accuracy(labelled) > 0.7


def test_model_series_counts_the_same_matches(spark, sf001):
    flat, lex = read_table(spark, sf001, "flat_works"), read_table(spark, sf001, "lexicon")
    from worksight.plans import sentiment

    fitted = model.train(model.labelled_works(latest_per_doi(flat), lex))
    by_model = {r.period: r for r in sentiment.sentiment_series(
        flat, None, "robust", "2015-01-01", "2024-12-31", "month", scorer=model.scorer(fitted)).collect()}
    by_lexicon = {r.period: r.n_docs for r in sentiment.sentiment_series(
        flat, lex, "robust", "2015-01-01", "2024-12-31", "month").collect()}
    assert {p: r.n_docs for p, r in by_model.items()} == by_lexicon
    assert all(-1.0 <= r.sentiment <= 1.0 for r in by_model.values())


def test_model_round_trip(spark, sf001, scratch):
    latest = latest_per_doi(read_table(spark, sf001, "flat_works"))
    fitted = model.train(model.labelled_works(latest, read_table(spark, sf001, "lexicon")))
    model.save(fitted, f"{scratch}/model")
    again = model.load(f"{scratch}/model")
    a = {r.doi: r.model_score for r in model.model_scores(fitted, latest).collect()}
    b = {r.doi: r.model_score for r in model.model_scores(again, latest).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)

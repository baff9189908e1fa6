"""Update-day gaps, the model's evaluation and answers over a rearranged corpus."""

from __future__ import annotations

import datetime as dt

import pytest
from pagefixtures import body, page, pages_df, work
from worksight.operators.update_days import update_day_gaps
from worksight.plans import model
from worksight.sources.tables import read_table


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def chain(harvest: int, first: str, last: str, complete: bool = True) -> list[tuple]:
    pages = [page(harvest * 10, harvest, "backfill", cursor="*", text=body([work("a")], "c"), update_from=day(first))]
    if complete:
        pages.append(page(harvest * 10 + 1, harvest, "backfill", cursor="c", text=body([], "d"), update_from=day(first)))
    return [(*p[:4], day(last), *p[5:]) for p in pages]


def walk(harvest: int, first: str, total: int = 1) -> list[tuple]:
    return [page(harvest * 10, harvest, "daily", offset=0, text=body([work("a")], total=total), update_from=day(first))]


def test_update_day_gaps(spark):
    pages = [
        *chain(1, "2021-06-20", "2021-07-02"), *chain(2, "2021-07-02", "2021-07-03"), *chain(3, "2021-07-01", "2021-07-01"),
        *chain(4, "2021-07-05", "2021-07-09", complete=False), *chain(5, "2021-07-06", "2021-07-06", complete=False),
        *walk(6, "2021-07-08"), *walk(7, "2021-07-08", total=21), *walk(8, "2021-07-10", total=21),
    ]
    assert sorted(map(tuple, update_day_gaps(pages_df(spark, pages)).collect())) == [
        (day("2021-07-04"), day("2021-07-07"), 4, 2), (day("2021-07-09"), day("2021-07-10"), 2, 1)]
    assert update_day_gaps(pages_df(spark, [])).collect() == []
    assert update_day_gaps(pages_df(spark, walk(1, "2021-07-01"))).collect() == []


RATED = "rating_id long, doi string, abstract string, rating string, held_out boolean"


def test_model_is_judged_by_ratings_it_has_not_seen(spark):
    # Ratings made up for the test: held-out readers call "grim" positive.
    rows = [(i, f"d{i}", text, rating, False) for i, (text, rating) in enumerate(
        [("fine work", "positive"), ("grim work", "negative"), ("odd", None), ("so so", "neutral")] * 20)]
    rows += [(100 + i, "h", text, rating, True) for i, (text, rating) in enumerate(
        [("fine", "positive"), ("fine", "negative"), ("grim", "positive"), ("grim", "negative"), ("fine work", "positive"),
         ("grim", "neutral"), ("grim", None)])]
    rated = spark.createDataFrame(rows, RATED)
    lexicon = spark.createDataFrame([("fine", -1)], "word string, weight int")
    fitted = model.rated_model(rated)
    got = {r.scorer: tuple(r)[1:6] for r in model.evaluate(rated, lexicon, fitted).collect()}
    # n_rated, true and false positives, true and false negatives.
    assert got == {"lexicon": (5, 1, 1, 1, 2), "model": (5, 2, 1, 1, 1)}
    # Held-out ratings don't change the model, which is loaded rather than trained again.
    assert model.rated_model(rated.where("NOT held_out")).uid == fitted.uid
    nothing = model.evaluate(rated.where("NOT held_out"), lexicon, fitted).collect()
    assert sorted(map(tuple, nothing)) == [("lexicon", 0, 0, 0, 0, 0, None), ("model", 0, 0, 0, 0, 0, None)]
    with pytest.raises(ValueError):
        model.rated_model(rated.where("held_out"))

"""Past days' corpora, spelling suggestions and author profiles, on small made-up rows and whole tables."""

from __future__ import annotations

import datetime as dt

from oracle import multiset
from pyspark.sql import functions as F
from shuffles import shuffled_rows

from worksight import reports
from worksight.operators.history import corpus_as_of
from worksight.operators.versions import latest_per_doi
from worksight.plans import authors
from worksight.plans.authors import author_profiles
from worksight.plans.suggestions import keyword_suggestions
from worksight.sources.tables import read_table


def test_history_gives_the_corpus_of_any_day(spark, odd):
    flat = read_table(spark, odd, "flat_works")
    history = reports.stored_history(spark, odd).cache()
    first, last = flat.agg(F.min("landed_at"), F.max("landed_at")).first()
    for moment in (first - dt.timedelta(1), first, first + (last - first) / 3, first + (last - first) / 2, last):
        then = corpus_as_of(history, moment)
        want = latest_per_doi(flat.where(F.col("landed_at") <= F.lit(moment))).withColumnRenamed("landed_at", "valid_from")
        columns = sorted(set(want.columns) & set(then.columns))
        assert multiset(then.select(columns).collect()) == multiset(want.select(columns).collect())


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_against_all_pairs(spark):
    # Words made up for the test, on both sides of the length from which parts are compared.
    long = "abcdefghijklmnopqrstuvwxyz"
    words = {"a", "ab", "é", "analisis", "análisis", "analyses", "stop", "stopp"}
    for n in (13, 14, 15, 16, 17, 18, 19, 26):
        word = long[:n]
        words |= {word, word[1:], word[2:], word[:-2], "zz" + word, word[:5] + "q" + word[5:], word[:7] + word[9:],
                  "q" + word[1:-1] + "q", word[:3] + "éé" + word[5:]}
    asked = sorted(words - {"stopp"} | {"analysis", long[:20], "unlike" * 3})
    flat = spark.createDataFrame([(" ".join(sorted(words)),), ("ab ab stop",), ("",)], "abstract string")
    stops = spark.createDataFrame([("stop",)], "word string")
    checked = spark.createDataFrame([(True, asked), (True, ["a"]), (False, ["abx"])], "valid boolean, keyword_tokens array<string>")
    got = {}
    for row in keyword_suggestions(checked, flat, stops, k=1000).collect():
        got.setdefault(row.asked_word, []).append((row.distance, -row.n_docs, row.suggestion, row["rank"]))
    for word in asked:
        near = sorted((edits(word, w), -2 if w == "ab" else -1, w) for w in words - {"stop", word} if edits(word, w) <= 2)
        assert sorted(got.pop(word, [])) == [(*n, i) for i, n in enumerate(near, 1)], word
    assert not got


def test_author_profiles(spark):
    works = spark.createDataFrame([
        ("1", "Ann Lee,  Bo , Ann Lee, ", "good", "2020-02-30"), ("2", "Bo, Cy", "", "2019-01-01"),
        ("3", "Bo", "plain", "2021-05-05"), ("4", "", "good", "2021-05-05"), ("5", "Cy, Bo", "good good", "")],
        "doi string, authors string, abstract string, creation_date string")
    lexicon = spark.createDataFrame([("good", 2)], "word string, weight int")
    assert sorted(map(tuple, author_profiles(works, lexicon).collect())) == [
        ("Ann Lee", 1, None, None, 1, 2.0), ("Bo", 4, 2019, 2021, 2, 2.0), ("Cy", 2, 2019, 2019, 1, 4.0)]
    assert author_profiles(works.limit(0), lexicon).count() == 0


def test_coauthors_of_large_teams(spark, monkeypatch):
    # Teams of made-up names that share members, with more pairs than may be shuffled.
    teams = [{f"A{i}" for i in range(first, last)} for first, last in ((0, 300), (200, 420), (5, 6), (900, 902))]
    works = spark.createDataFrame([(str(i), ", ".join(sorted(t)), "", "") for i, t in enumerate(teams)],
                                  "doi string, authors string, abstract string, creation_date string")
    lexicon = spark.createDataFrame([("good", 2)], "word string, weight int")
    found = author_profiles(works, lexicon)
    assert shuffled_rows(found) < 10_000
    want = {a: len(set().union(*(t for t in teams if a in t))) - 1 for a in set().union(*teams)}
    assert {r.author: r.n_coauthors for r in found.collect()} == want
    monkeypatch.setattr(authors, "BLOCK_PAIRS", 1_000)
    assert {r.author: r.n_coauthors for r in author_profiles(works, lexicon).collect()} == want

"""Periodic runs against a search that compares every text with itself at every distance."""

from __future__ import annotations

import numpy as np
import pytest

from worksight.llm.periodic_runs import periodic_runs


def by_comparison(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for end in (i for i, alike in enumerate(same) if not alike):
            length = end - start + period
            run = words[start:start + length]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng: np.random.Generator) -> list[str]:
    """Made-up words from a tiny vocabulary, with phrases repeated up to eight times."""
    words: list[str] = []
    for _ in range(rng.integers(1, 7)):
        phrase = rng.choice(["a", "b", "é"], rng.integers(1, 20)).tolist()
        words += (phrase * int(rng.integers(1, 9)))[:int(rng.integers(1, 90))]
    return words


def test_equals_comparison_at_every_distance(spark):
    rng = np.random.default_rng(3)
    texts = [repetitive(rng) for _ in range(600)]
    texts += [["a"] * 3000, ["a", "b", "c"] * 999 + ["c"], (["a"] * 40 + ["b"]) * 5]
    docs = spark.createDataFrame([(i, " \n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    assert sum(len(row.runs) for row in rows) > 300
    for row in rows:
        words = texts[row.doc_id]
        expected = by_comparison(words)
        assert [tuple(run) for run in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("text", [None, "", " \t\n ", "a b c", "a a a a a"])
def test_texts_without_runs(spark, text):
    schema = "doc_id long, text string, runs int, id string"
    row, again = periodic_runs(spark.createDataFrame([(None, text, 1, "x")] * 2, schema)).collect()
    assert row == again and row.doc_id is None and row.runs == []
    assert row.collapsed == " ".join((text or "").split())


def test_words_end_at_ascii_white_space_alone(spark):
    text = "x y " * 5 + "x y x\x1fy"
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.runs == [] and row.collapsed == text


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []

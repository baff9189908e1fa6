"""The whole way from raw documents to token files, on a small corpus with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 80) -> str:
    """Invented words, none of them met in other prose of this test more than by chance."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmnoprstuv"), rng.integers(3, 8))) for _ in range(n))


def tables(spark, folder: str, texts: list[tuple], toxic: list[int], passages: list[str]) -> str:
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 0, int(i in toxic)) for i, _ in texts if i is not None and i < 60]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(f"b{n}", t) for n, t in enumerate(passages)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_removes_what_each_stage_is_for(spark, scratch):
    # Invented stand-ins for toxic words, so that half of the labelled texts can be told apart.
    toxic = list(range(1, 60, 2))
    texts = [(i, prose(i) + (" vilely hatefully" * 5 if i in toxic else "")) for i in range(60)]
    passage = prose(900, 30)
    texts += [(60, prose(2) + " more"), (61, f"{prose(61, 40)} {passage} {prose(62, 40)}"), (62, None), (63, ""),
              (64, "too short"), (None, prose(65)), (None, prose(66)), (67, prose(67)), (67, prose(68))]
    found = corpus_pipeline.run(spark, tables(spark, scratch, texts, toxic, [passage])).collect()
    kept = sorted((r["doc_id"] for r in found), key=lambda i: (i is not None, i))
    either = [60 if 60 in kept else 2]
    assert kept == [None, None, *sorted([0, *range(4, 60, 2), *either, 67, 67])]
    at = 0
    for row in sorted(found, key=lambda r: r["start"]):
        assert row["start"] == at
        at += row["n_tokens"]


@pytest.mark.parametrize("texts", [[], [(1, None), (1, None), (None, "")]])
def test_pipeline_of_nothing_worth_keeping(spark, scratch, texts):
    assert corpus_pipeline.run(spark, tables(spark, scratch, texts, [], [])).count() == 0

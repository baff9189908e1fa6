"""One-word series from the stored index."""

from __future__ import annotations

import pytest
from oracle import multiset

from worksight.plans import word_index
from worksight.plans.sentiment import sentiment_series
from worksight.sources.tables import read_table

RANGE = ("2012-03-04", "2025-06-30")


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    """An index appended in two parts, and the tables it came from."""
    flat, lexicon = read_table(spark, sf001, "flat_works"), read_table(spark, sf001, "lexicon")
    path = str(tmp_path_factory.mktemp("index"))
    for part in ("route = 'daily'", "route != 'daily'"):
        word_index.store(word_index.keyword_index(flat.where(part), lexicon), path, shelves=16)
    return path, flat, lexicon


@pytest.mark.parametrize("keyword", ["robust", " THE ", "análisis", "nosuchword"])
@pytest.mark.parametrize("grain", ["day", "year"])
def test_look_up_equals_scan(spark, stored, keyword, grain):
    path, flat, lexicon = stored
    looked_up = word_index.look_up(spark, path, keyword, *RANGE, grain, shelves=16).collect()
    assert looked_up == sentiment_series(flat, lexicon, keyword, *RANGE, grain).collect()


def test_look_up_reads_one_shelf_and_skips_other_words(spark, stored):
    rows = word_index.stored_rows(spark, stored[0], "robust", shelves=16)
    plan = rows._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,robust)]" in plan
    assert {r[0] for r in rows.select("shelf").distinct().collect()} == {rows.first().shelf}
    scan = next(line for line in plan.splitlines() if line.startswith("PartitionFilters"))
    assert f"(shelf#" in scan and f"= {rows.first().shelf})" in scan


def test_rebuild_merges_parts(spark, stored, scratch):
    word_index.rebuild(spark, stored[0], f"{scratch}/whole", shelves=8)
    whole = spark.read.parquet(f"{scratch}/whole")
    assert whole.count() == whole.select("word", "creation_date").distinct().count() < spark.read.parquet(stored[0]).count()
    assert multiset(word_index.read_index(spark, stored[0]).collect()) == multiset(
        word_index.read_index(spark, f"{scratch}/whole").collect())


def test_phrases_are_refused(spark, stored):
    with pytest.raises(ValueError):
        word_index.look_up(spark, stored[0], "climate change", *RANGE)

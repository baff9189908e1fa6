"""The works API data source, over a replay file of captured responses.

Every response, cursor and work here is made up for the test; no network or
server is involved.
"""

from __future__ import annotations

import json

import pytest
from pagefixtures import body, work
from pyspark.sql import functions as F

from worksight.operators import chains
from worksight.plans import ingest
from worksight.sources import api


def replay_file(path, entries):
    with open(path, "w", encoding="utf-8") as fh:
        for key, responses in entries.items():
            fh.write(json.dumps({"key": key, "responses": responses}) + "\n")
    return path


def read(spark, **options):
    api.register(spark)
    reader = spark.read.format("works_api").option("transport", "replay:replay_transport")
    reader = reader.option("backoff_seconds", "0")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def test_cursor_paging_per_day(spark, scratch):
    entries = {
        "cursor|2024-01-01|*": [[200, body([work("a1"), work("a2")], "c1")]],
        "cursor|2024-01-01|c1": [[503, None], [200, body([work("a3")], "c2")]],
        "cursor|2024-01-01|c2": [[200, body([], "c3")]],
        "cursor|2024-01-02|*": [[200, body([work("b1")], None)]],
    }
    path = replay_file(f"{scratch}/replay.jsonl", entries)
    pages = read(spark, mode="cursor", **{"from": "2024-01-01", "until": "2024-01-03"}, replay_file=path)
    assert pages.rdd.getNumPartitions() == 3
    rows = pages.collect()
    assert len(rows) == 6
    assert sorted((r.request_cursor, r.attempt, r.http_status) for r in rows if str(r.update_from) == "2024-01-01") == [
        ("*", 1, 200), ("c1", 1, 503), ("c1", 2, 200), ("c2", 1, 200)]
    assert len({r.page_id for r in rows}) == 6
    works = ingest.backfill_rows(pages)
    assert sorted(r.doi for r in works.collect()) == ["a1", "a2", "a3", "b1"]
    check = {str(r.update_from): r.complete for r in chains.cursor_chain_check(pages).collect()}
    assert check == {"2024-01-01": True, "2024-01-02": False, "2024-01-03": True}


def test_offset_paging_splits_offsets(spark, scratch):
    entries = {f"offset|2024-02-01|{o}": [[200, body([work(f"d{o}-{i}") for i in range(n)], total=41)]]
               for o, n in ((0, 20), (20, 20), (40, 1))}
    path = replay_file(f"{scratch}/replay.jsonl", entries)
    pages = read(spark, mode="offset", since="2024-02-01", pages_per_task="2", replay_file=path)
    assert pages.rdd.getNumPartitions() == 2
    assert sorted(r.request_offset for r in pages.collect()) == [0, 20, 40]
    assert ingest.daily_rows(pages).count() == 41
    assert pages.where(F.col("route") != "daily").count() == 0


def test_failing_request_fails_the_job(spark, scratch):
    entries = {"cursor|2024-03-01|*": [[500, None]]}
    path = replay_file(f"{scratch}/replay.jsonl", entries)
    pages = read(spark, mode="cursor", **{"from": "2024-03-01", "until": "2024-03-01"},
                 replay_file=path, max_retries="2")
    with pytest.raises(Exception, match="failed after 2 attempts"):
        pages.collect()


def test_each_run_lands_beside_earlier_ones(spark, scratch):
    first = replay_file(f"{scratch}/1.jsonl", {"offset|2024-02-01|0": [[200, body([work("a")], total=1)]]})
    second = replay_file(f"{scratch}/2.jsonl", {"offset|2024-02-01|0": [[200, body([work("b")], total=1)]]})
    out = f"{scratch}/daily"
    for run, path in ((1, first), (2, second), (2, second)):
        ingest.append_daily(read(spark, mode="offset", since="2024-02-01", replay_file=path, run=run), out)
    assert sorted(r.doi for r in ingest.read_route_csv(spark, out).collect()) == ["a", "b"]


def test_offset_walk_follows_a_growing_total(spark, scratch):
    totals = {0: 21, 20: 60, 40: 60}
    entries = {f"offset|2024-02-01|{o}": [[200, body([work(f"d{o}")], total=t)]] for o, t in totals.items()}
    path = replay_file(f"{scratch}/replay.jsonl", entries)
    pages = read(spark, mode="offset", since="2024-02-01", replay_file=path)
    assert sorted(r.request_offset for r in pages.collect()) == [0, 20, 40]


@pytest.mark.parametrize("answer", [[404, "gone"], [403, None], [200, '{"message": {"items": ['], [200, "{}"]])
def test_an_unusable_answer_is_retried_and_then_fails(spark, scratch, answer):
    good = [200, body([work("x")], "c1")]
    entries = {"cursor|2024-03-01|*": [answer, good], "cursor|2024-03-01|c1": [[200, body([], "c2")]],
               "cursor|2024-03-02|*": [good], "cursor|2024-03-02|c1": [answer]}
    path = replay_file(f"{scratch}/replay.jsonl", entries)
    day = lambda d: read(spark, mode="cursor", **{"from": d, "until": d}, replay_file=path, max_retries="2")
    assert [r.attempt for r in day("2024-03-01").collect()] == [1, 2, 1]
    with pytest.raises(Exception, match="failed after 2 attempts"):
        day("2024-03-02").collect()

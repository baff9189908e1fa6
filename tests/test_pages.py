"""Landed responses: parsing, de-duplication, quarantine, chains and offset plans."""

from __future__ import annotations

from pagefixtures import body, page, pages_df, work

from worksight.operators import chains, offsets, pagestats
from worksight.sources import dumps, pages


def test_parse_pages_marks_unparseable(spark):
    rows = [
        page(1, 10, "backfill", cursor="*", text=body([work("a")], "c1", 2)),
        page(2, 10, "backfill", cursor="c1", text=body([work("a")], "c2")[:-5]),  # cut off
        page(3, 10, "backfill", cursor="c2", text="[1, 2]"),
        page(4, 10, "backfill", cursor="c3", text="<html>busy</html>"),
        page(5, 10, "backfill", cursor="c4", text=None),
        page(6, 10, "backfill", cursor="c5", text="{}"),
        page(7, 10, "backfill", cursor="c6", status=503, text="oops"),
        page(8, 10, "backfill", cursor="c7", text='{"message": "not an object"}'),
        page(9, 10, "backfill", cursor="c8", text='{"message": {}} trailing'),
        page(11, 10, "backfill", cursor="c9", text='{"message": {}}{"message": {}}'),
        page(12, 10, "backfill", cursor="c10", text='\n\t{"message": {"items": []}}\r\n'),
        page(13, 10, "backfill", cursor="c11", text="\ufeff" + body([], None)),
    ]
    got = {r.page_id: r for r in pages.parse_pages(pages_df(spark, rows)).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 8, 9, 11, 12, 13}
    assert [got[i].parsed for i in (9, 11, 12, 13)] == [False, False, True, False]
    assert (got[1].parsed, got[1].n_items, got[1].next_cursor, got[1].total_results) == (True, 1, "c1", 2)
    assert [got[i].parsed for i in (2, 3, 4, 5)] == [False] * 4
    assert got[2].n_items is None and got[2].next_cursor is None
    assert (got[6].parsed, got[6].n_items) == (True, 0)
    assert (got[8].parsed, got[8].n_items) == (True, 0)


def test_dedup_and_failed_pages(spark):
    b = body([work("x"), work("y")], "c1", 2)
    rows = [
        page(1, 10, "backfill", cursor="*", status=500, text=None),
        page(2, 10, "backfill", cursor="*", text=b, fetched_minute=9),
        page(3, 10, "backfill", cursor="*", text=b, fetched_minute=5),
        page(4, 10, "backfill", cursor="c1", status=429, text="slow down"),
        page(5, 11, "daily", offset=0, text="{bad"),
        page(6, 11, "daily", offset=20, status=200, text=body([], total=20)),
    ]
    df = pages_df(spark, rows)
    dedup = {r.page_id: r.n_copies for r in pages.page_dedup(df).collect()}
    assert dedup == {3: 2, 5: 1, 6: 1}
    failed = {r.page_id: (r.reason, r.recovered) for r in pages.failed_pages(df).collect()}
    assert failed == {1: ("http", True), 4: ("http", False), 5: ("unparseable", False)}
    counts = {r.harvest_id: (r.n_pages, r.n_items) for r in pagestats.batch_counts(df).collect()}
    assert counts == {10: (1, 2), 11: (1, 0)}


def walk(chain_pages):
    """Brute-force chain walk over (page_id, cursor, n_items, next) of one harvest."""
    by_cursor = {}
    for pid, cur, n, nxt in sorted(chain_pages):
        by_cursor.setdefault(cur, (pid, n, nxt))
    out, cur = [], "*"
    while cur in by_cursor:
        pid, n, nxt = by_cursor[cur]
        out.append((len(out), pid, n))
        if nxt is None or n == 0:
            break
        cur = nxt
    return out


def test_cursor_chains_match_a_walk(spark):
    layouts = {
        # harvest: list of (page_id, cursor, n_items, next_cursor)
        100: [(1, "*", 2, "a"), (2, "a", 2, "b"), (3, "b", 1, "c"), (4, "c", 0, "d")],   # complete
        101: [(10, "*", 2, "a"), (11, "a", 2, "b")],                                     # stops early
        102: [(20, "a", 2, "b")],                                                        # no start
        103: [(30, "*", 1, None)],                                                       # no cursor
        104: [(40 + i, "*" if i == 0 else f"k{i}", 1, f"k{i + 1}") for i in range(37)],  # long
    }
    rows = []
    for h, layout in layouts.items():
        for pid, cur, n, nxt in layout:
            rows.append(page(pid, h, "backfill", cursor=cur,
                             text=body([work(f"{h}-{pid}-{i}") for i in range(n)], nxt)))
    rows.append(page(99, 101, "backfill", cursor="b", status=500, text=None))
    df = pages_df(spark, rows)
    got = {}
    for r in chains.cursor_chain_order(df).collect():
        got.setdefault(r.harvest_id, []).append((r.position, r.page_id, r.n_items))
    expected = {h: walk(layout) for h, layout in layouts.items() if walk(layout)}
    assert {h: sorted(v) for h, v in got.items()} == expected
    check = {r.harvest_id: (r.n_pages, r.n_items, r.complete) for r in chains.cursor_chain_check(df).collect()}
    assert check[100] == (4, 5, True)
    assert check[101] == (2, 4, False)
    assert check[102] == (0, 0, False)
    assert check[103] == (1, 1, False)
    assert check[104] == (37, 37, False)
    resume = {r.harvest_id: (r.resume_cursor, r.n_items_done)
              for r in chains.backfill_resume_points(df).collect()}
    assert resume == {101: ("b", 4), 102: ("*", 0), 103: (None, 1), 104: ("k37", 37)}


def plan_walk(responses, page_size=20):
    """Brute-force offset planning over {offset: total} of one harvest."""
    planned, k, last = [0], 0, None
    while True:
        if k in responses:
            last = responses[k]
        if last is None or not k + page_size < last:
            return planned
        k += page_size
        planned.append(k)


def test_offset_plans_match_a_walk(spark):
    cases = {
        1: {0: 0}, 2: {0: 20}, 3: {0: 41}, 4: {0: 45, 20: 54, 40: 62},
        5: {20: 100}, 6: {0: 100, 60: 30}, 7: {0: 61, 40: 200},
    }
    rows, pid = [], 0
    for h, resp in cases.items():
        for off, total in resp.items():
            pid += 1
            rows.append(page(pid, h, "daily", offset=off, text=body([work("d")], total=total)))
    pid += 1
    rows.append(page(pid, 8, "daily", offset=0, status=500, text=None))
    expected = {h: plan_walk(resp) for h, resp in cases.items()}
    expected[8] = [0]
    # Tiny buckets make successors cross bucket boundaries too.
    for bucket_pages in (offsets.BUCKET_PAGES, 1, 2):
        got = {}
        for r in offsets.offset_plan(pages_df(spark, rows), bucket_pages=bucket_pages).collect():
            got.setdefault(r.harvest_id, []).append(r.request_offset)
        assert {h: sorted(v) for h, v in got.items()} == expected, bucket_pages
    missing = {(r.harvest_id, r.request_offset, r.last_status)
               for r in offsets.offset_coverage(pages_df(spark, rows)).collect()}
    assert (8, 0, 500) in missing
    assert (4, 60, None) in missing
    assert (5, 0, None) in missing


def test_an_odd_element_costs_only_itself(spark):
    # Made up for the test: a number and a null among the works.
    body = '{"message": {"items": [{"DOI": "a"}, 5, {"DOI": "b"}, null]}}'
    rows = spark.createDataFrame([(1, 200, body)], "page_id long, http_status int, body string")
    got = pages.page_items(rows).orderBy("item_index").collect()
    assert [(r.item_index, r.doi) for r in got] == [(0, "a"), (1, None), (2, "b"), (3, None)]
    dump = spark.createDataFrame([("x.json", bytearray(b'{"items": ["odd", {"DOI": "a"}]}'))], "path string, content binary")
    assert [r.doi for r in dumps.scan_snapshot_items(dump).orderBy("item_index").collect()] == [None, "a"]

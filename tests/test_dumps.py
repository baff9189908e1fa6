"""Snapshot dump files: quarantine, item listing and flat rows.

File contents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

from pagefixtures import work

from worksight import schemas
from worksight.plans import ingest
from worksight.sources import dumps

GOOD = json.dumps({"items": [
    work("10.1/A", ["T1", "alt"], "<jats:title>Abstract</jats:title><jats:p>Body.</jats:p>",
         "2021-02-30T00:00:00Z", authors=[{"given": "Ana", "family": "Ruiz"}, {"family": "Li"}]),
    work("10.1/b", [], None, None),
]}, indent=2).encode()

FILES = {
    "/landing/works-1.json": GOOD,
    "/landing/works-1-copy.json": GOOD,
    "/landing/empty.json": b'{"items": []}',
    "/landing/bom.json": b"\xef\xbb\xbf" + GOOD,
    "/landing/cut.json": GOOD[:40],
    "/landing/latin1.json": '{"items": [{"DOI": "é"}]}'.encode("latin-1"),
    "/landing/noitems.json": b'{"other": []}',
    "/landing/works-1.json.gz": gzip.compress(GOOD),
    "/landing/README.txt": b"not a dump",
    "/landing/UPPER.JSON": GOOD,
}


def dump_df(spark):
    rows = [(p, dt.datetime(2021, 7, 1), len(c), bytearray(c)) for p, c in FILES.items()]
    return spark.createDataFrame(rows, schemas.DUMP_FILES)


def test_quarantine(spark):
    got = {r.path for r in dumps.dump_file_quarantine(dump_df(spark)).collect()}
    assert got == {"/landing/bom.json", "/landing/cut.json", "/landing/latin1.json", "/landing/noitems.json"}


def test_items_and_rows(spark):
    items = dumps.scan_snapshot_items(dump_df(spark)).collect()
    assert sorted((r.source_file, r.item_index) for r in items) == [
        ("/landing/works-1-copy.json", 0), ("/landing/works-1-copy.json", 1),
        ("/landing/works-1.json", 0), ("/landing/works-1.json", 1)]
    first = next(r for r in items if r.source_file == "/landing/works-1.json" and r.item_index == 0)
    assert (first.doi, first.title, first.n_authors) == ("10.1/A", ["T1", "alt"], 2)
    rows = sorted(tuple(r) for r in ingest.snapshot_rows(dump_df(spark)).collect())
    assert rows == [
        ("works-1", "10.1/A", "T1", "Ana Ruiz,  Li", "AbstractBody.", "2021-02-30"),
        ("works-1", "10.1/b", "", "", "", ""),
        ("works-1-copy", "10.1/A", "T1", "Ana Ruiz,  Li", "AbstractBody.", "2021-02-30"),
        ("works-1-copy", "10.1/b", "", "", "", ""),
    ]


def test_directory_reader_reads_only_top_level_json(spark, scratch):
    os.makedirs(f"{scratch}/nested")
    for name, content in [("a.json", GOOD), ("b.json.gz", gzip.compress(GOOD)), ("c.txt", b"x"),
                          ("nested/d.json", GOOD), ("e f%20g.json", b'{"items": []}')]:
        with open(f"{scratch}/{name}", "wb") as fh:
            fh.write(content)
    df = dumps.read_dump_directory(spark, scratch)
    names = sorted(r.path.rsplit("/", 1)[-1] for r in df.select("path").collect())
    assert names == ["a.json", "e f%20g.json"]
    assert len(ingest.snapshot_rows(df).collect()) == 2

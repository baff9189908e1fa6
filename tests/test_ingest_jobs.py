"""Ingest jobs that write: per-file outputs, appends with resume, CSV round trips."""

from __future__ import annotations

import datetime as dt
import json

from pagefixtures import body, page, pages_df, work
from pyspark.sql import functions as F
from test_dumps import dump_df

from worksight import schemas
from worksight.plans import ingest
from worksight.plans.sentiment import sentiment_series
from worksight.streaming import ingest as stream_ingest


def stored_titles(spark, out):
    stored = ingest.read_snapshot_outputs(spark, out).collect()
    return sorted((r.source_file, r.title) for r in stored)


def test_snapshot_outputs_replace_only_reconverted_files(spark, scratch):
    out = f"{scratch}/snapshot"
    rows = ingest.converted_files(dump_df(spark))
    ingest.run_snapshot_ingest(dump_df(spark), out, f"{scratch}/q")
    assert len(spark.read.parquet(f"{scratch}/q").collect()) == 4
    again = rows.where(F.col("source_file") == "works-1").withColumn("title", F.lit("changed"))
    ingest.write_snapshot_outputs(again, out)
    assert stored_titles(spark, out) == [
        ("works-1", "changed"), ("works-1", "changed"), ("works-1-copy", ""), ("works-1-copy", "T1")]


def test_snapshot_rerun_follows_changed_files(spark, scratch):
    out, quarantine = f"{scratch}/snapshot", f"{scratch}/q"
    dump = lambda *titles: json.dumps({"items": [work("10.1/x", [t]) for t in titles]})

    def run(**files):
        rows = [(f"/in/{name}.json", dt.datetime(2021, 7, 1), len(text), bytearray(text, "utf-8"))
                for name, text in files.items()]
        ingest.run_snapshot_ingest(spark.createDataFrame(rows, schemas.DUMP_FILES), out, quarantine)
        landed = ingest.scan_landed(spark, out).select("title").collect()
        assert sorted(r.title for r in landed) == sorted(title for _, title in stored_titles(spark, out))
        return stored_titles(spark, out)

    assert run(a=dump("one", "two"), b=dump("three"), c="{") == [("a", "one"), ("a", "two"), ("b", "three")]
    stored = spark.read.parquet(out).count()
    assert run(a=dump("one", "two"), b=dump("three"), c="{") == [("a", "one"), ("a", "two"), ("b", "three")]
    assert spark.read.parquet(out).count() == stored
    # One file became empty, one unreadable, and one readable.
    assert run(a=dump(), b="[", c=dump("four")) == [("b", "three"), ("c", "four")]
    assert run(a=dump("one", "two")) == [("a", "one"), ("a", "two"), ("b", "three"), ("c", "four")]
    assert sorted(r.path for r in spark.read.parquet(quarantine).collect()) == ["/in/b.json", "/in/c.json"]


# Values with edge spaces, quotes, commas and newlines, made up for the test.
TRICKY = ' "quoted", and\nnewline \t'


def harvest_pages():
    return [
        page(1, 7, "backfill", cursor="*", text=body([work("10.5/a", [TRICKY], "<jats:p>x</jats:p>",
                                                          parts=[[2021, 3, 4]])], "c1")),
        page(2, 7, "backfill", cursor="*", text=body([work("10.5/a", [TRICKY])], "c1")),
        page(3, 7, "backfill", cursor="c1", text=body([work("10.5/b")], "c2")),
        page(4, 8, "daily", offset=0, text=body([work("10.6/c", [TRICKY], f"<jats:p>{TRICKY}</jats:p>",
                                                      "2021-03-04T23:30:00-05:00")], total=21)),
        page(5, 8, "daily", offset=20, text=body([work("10.6/d")], total=21)),
        page(6, 8, "daily", offset=20, text=body([work("10.6/d")], total=21)),
        page(7, 8, "daily", offset=40, text=body([work("10.6/e")], total=21)[:30]),
        page(8, 7, "backfill", cursor="c2", text="<html>cut"),
    ]


def test_backfill_append_resumes_without_repeats(spark, scratch):
    corpus = f"{scratch}/corpus"
    pages = pages_df(spark, harvest_pages())
    first = {r.harvest_id: r.n_rows for r in ingest.append_backfill(pages.where("page_id <= 2"), corpus).collect()}
    assert first == {7: 1}
    second = {r.harvest_id: r.n_rows for r in ingest.append_backfill(pages, corpus, f"{scratch}/q").collect()}
    assert second == {7: 1}
    assert [r.page_id for r in spark.read.parquet(f"{scratch}/q").collect()] == [8]
    stored = spark.read.parquet(corpus)
    assert sorted(r.doi for r in stored.collect()) == ["10.5/a", "10.5/b"]
    a = stored.where("doi = '10.5/a'").first()
    assert (a.title, a.abstract, a.creation_date, a.update_date) == (TRICKY, "x", "2021-03-04", dt.date(2024, 2, 26))


def test_daily_csv_round_trip(spark, scratch):
    out = f"{scratch}/daily"
    pages = pages_df(spark, harvest_pages())
    added = {r.harvest_id: r.n_rows for r in ingest.append_daily(pages, out, quarantine_dir=f"{scratch}/q").collect()}
    assert added == {8: 2}
    assert [r.page_id for r in spark.read.parquet(f"{scratch}/q").collect()] == [7]
    assert {r.harvest_id: r.n_rows for r in ingest.append_daily(pages, out).collect()} == {}
    back = ingest.read_route_csv(spark, out)
    rows = {r.doi: r for r in back.collect()}
    assert set(rows) == {"10.6/c", "10.6/d"}
    assert rows["10.6/c"].title == TRICKY and rows["10.6/c"].abstract == TRICKY
    assert rows["10.6/c"].creation_date == "2021-03-04"
    assert rows["10.6/d"].abstract == "" and rows["10.6/d"].authors == ""
    csv_files = [f for f in spark.sparkContext.wholeTextFiles(out).keys().collect() if f.endswith(".csv")]
    assert len(csv_files) == 1


def test_all_routes_reach_the_sentiment_series(spark, scratch):
    landing = f"{scratch}/landing"
    dump = json.dumps({"items": [work("s", [TRICKY], "<jats:p>robust good</jats:p>", "2021-03-04T00:00:00Z")]})
    dumps = spark.createDataFrame(
        [("/in/works.json", dt.datetime(2021, 7, 1), len(dump), bytearray(dump, "utf-8"))], schemas.DUMP_FILES)
    ingest.run_snapshot_ingest(dumps, f"{landing}/snapshot", f"{scratch}/q")
    item = lambda doi, text: work(doi, ["t"], f"<jats:p>{text}</jats:p>", "2021-03-05T00:00:00Z", parts=[[2021, 3, 5]])
    pages = pages_df(spark, [
        page(1, 1, "backfill", cursor="*", text=body([item("b", "robust bad")], "c1")),
        page(2, 2, "daily", offset=0, text=body([item("d", "robust good good")], total=1)),
    ])
    ingest.append_backfill(pages, f"{landing}/backfill")
    ingest.append_daily(pages, f"{landing}/daily")
    for run, text in ((3, "robust bad bad"), (4, "robust")):
        pages_df(spark, [page(run, run, "daily", offset=0, text=body([item(f"stream-{run}", text)], total=1))]
                 ).write.parquet(f"{scratch}/pages-{run}")
        stream = spark.readStream.schema(schemas.API_PAGES).parquet(f"{scratch}/pages-{run}")
        for q in stream_ingest.start_ingest(stream, f"{landing}/streamed", f"{scratch}/qs", f"{scratch}/ck-{run}"):
            q.awaitTermination()

    ingest.write_corpus(ingest.typed_corpus(ingest.scan_landed(spark, landing)), f"{scratch}/corpus")
    corpus = spark.read.parquet(f"{scratch}/corpus")
    assert sorted((r.doi, r.route) for r in corpus.collect()) == [
        ("b", "backfill"), ("d", "daily"), ("s", "snapshot"), ("stream-3", "daily"), ("stream-4", "daily")]
    assert corpus.where("doi = 's'").first().title == TRICKY
    lexicon = spark.createDataFrame([("good", 2), ("bad", -1)], "word string, weight int")
    series = sentiment_series(corpus, lexicon, "robust", "2021-03-01", "2021-03-31", "day")
    # Scores: s 2; b -1, d 4, stream-3 -2, stream-4 0.
    assert [(str(r.period), r.n_docs, r.sentiment) for r in series.collect()] == [
        ("2021-03-04", 1, 2.0), ("2021-03-05", 4, 0.25)]


def test_stream_and_batch_share_the_corpus_folder(spark, scratch):
    corpus = f"{scratch}/corpus"
    pages = pages_df(spark, harvest_pages())
    ingest.append_backfill(pages.where("page_id <= 2"), corpus)
    landing = f"{scratch}/landing"
    pages.where("route = 'daily'").write.parquet(landing)
    stream = spark.readStream.schema(schemas.API_PAGES).parquet(landing)
    for q in stream_ingest.start_ingest(stream, corpus, f"{scratch}/quarantine", f"{scratch}/ck"):
        q.awaitTermination()
    stored = ingest.read_ingested(spark, corpus)
    assert sorted(r.doi for r in stored.collect()) == ["10.5/a", "10.6/c", "10.6/d"]
    again = {r.harvest_id: r.n_rows for r in ingest.append_backfill(pages, corpus).collect()}
    assert again == {7: 1}
    assert sorted(r.doi for r in ingest.read_ingested(spark, corpus).collect()) == [
        "10.5/a", "10.5/b", "10.6/c", "10.6/d"]

"""Streams equal their batch counterparts across a restart.

Each table is landed as several Parquet files in landing order.  A stream
processes the first files, stops, and is restarted from its checkpoint after
the remaining files land, including rows with old creation dates and
responses landed twice.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from oracle import multiset
from pyspark.sql import functions as F

from worksight import schemas
from worksight.operators.versions import latest_per_doi
from worksight.plans import ingest, sentiment
from worksight.sources import pages as page_ops
from worksight.sources.tables import read_table
from worksight.streaming import analytics, failed, upsert
from worksight.streaming import ingest as stream_ingest


def land(spark, table, order_col, landing, chunks):
    """Split ``table`` into ``chunks`` files by ``order_col``, staged beside ``landing``.

    Returns the staged paths in landing order; :func:`publish` moves them in.
    """
    pdf = table.orderBy(order_col).toPandas()
    arrow_schema = to_arrow_schema(table.schema)
    staging = landing + "-staging"
    os.makedirs(landing, exist_ok=True)
    os.makedirs(staging, exist_ok=True)
    size = -(-len(pdf) // chunks)
    paths = []
    for i in range(chunks):
        part = pdf.iloc[i * size:(i + 1) * size]
        path = f"{staging}/part-{i:03d}.parquet"
        arrow = pa.Table.from_pandas(part, schema=arrow_schema, preserve_index=False)
        pq.write_table(arrow, path, coerce_timestamps="us")
        paths.append((path, f"{landing}/part-{i:03d}.parquet"))
    return paths


def publish(paths):
    for staged, final in paths:
        os.replace(staged, final)


def stream_of(spark, landing, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def run_twice(spark, files, start_query):
    """Process the first half of ``files``, stop, publish the rest, restart."""
    half = len(files) // 2
    publish(files[:half])
    q = start_query()
    q.awaitTermination()
    publish(files[half:])
    q = start_query()
    q.awaitTermination()


def rows_equal(a, b):
    return multiset(a.collect()) == multiset(b.collect())


def test_upsert_survives_late_rows_new_checkpoints_and_compaction(spark, sf001, scratch):
    read_table(spark, sf001, "flat_works").limit(300).write.parquet(f"{scratch}/landed")
    flat = spark.read.schema(schemas.FLAT_WORKS).parquet(f"{scratch}/landed")
    # A late-landing older version: no update day and an early landing time.
    older = (flat.withColumn("update_date", F.lit(None).cast("date"))
             .withColumn("landed_at", F.lit("1990-01-01").cast("timestamp_ntz"))
             .withColumn("title", F.lit("old")))

    def merge(rows, folder, table, checkpoint):
        rows.write.mode("append").parquet(f"{scratch}/{folder}")
        upsert.start_upsert(stream_of(spark, f"{scratch}/{folder}", schemas.FLAT_WORKS), f"{scratch}/{table}",
                            f"{scratch}/{checkpoint}").awaitTermination()
        return multiset(upsert.read_table(spark, f"{scratch}/{table}").collect())

    expected = multiset(latest_per_doi(flat).collect())
    assert merge(flat, "a", "table", "first") == expected
    assert merge(older, "b", "table", "second") == expected
    upsert.compact(spark, f"{scratch}/table", f"{scratch}/compacted")
    assert merge(older, "a", "compacted", "first") == expected


def test_ingest_and_quarantine_streams(spark, sf001, scratch):
    api = read_table(spark, sf001, "api_pages")
    # Every response lands a second time much later, as a re-delivery.
    again = api.withColumn("page_id", F.col("page_id") + 1_000_000).withColumn(
        "fetched_at", F.lit("2031-01-01").cast("timestamp_ntz"))
    table = api.unionByName(again)
    files = land(spark, table, "fetched_at", f"{scratch}/pages", 6)

    def src():
        return stream_of(spark, f"{scratch}/pages", schemas.API_PAGES)

    def start():
        qs = stream_ingest.start_ingest(src(), f"{scratch}/corpus", f"{scratch}/quarantine", f"{scratch}/ck")

        class Both:
            def awaitTermination(self):
                for q in qs:
                    q.awaitTermination()
        return Both()

    run_twice(spark, files, start)
    table = spark.read.schema(schemas.API_PAGES).parquet(f"{scratch}/pages")
    got = stream_ingest.read_stream_rows(spark, f"{scratch}/corpus").select(
        "route", "harvest_id", "doi", "title", "authors", "abstract", "creation_date", "update_date")
    expected = ingest.route_rows(table).select(
        "route", "harvest_id", "doi", "title", "authors", "abstract", "creation_date", "update_date")
    assert rows_equal(got, expected)

    publish_dir = f"{scratch}/pages"
    q = failed.start_quarantine(stream_of(spark, publish_dir, schemas.API_PAGES),
                                f"{scratch}/failed", f"{scratch}/delivered", f"{scratch}/ck5")
    q.awaitTermination()
    assert rows_equal(failed.read_quarantine(spark, f"{scratch}/failed", f"{scratch}/delivered"),
                      page_ops.failed_pages(table))


def test_series_is_stored_with_one_sort_in_one_task(spark, monkeypatch):
    written = []
    monkeypatch.setattr(analytics.sinks, "write_batch", lambda df, *_: written.append(df))
    totals = spark.range(100, numPartitions=20).select(
        F.format_string("day %03d", 99 - F.col("id")).alias("period"), F.lit(2).alias("n_docs"), F.lit(1).alias("total"))
    analytics._store_series("unused")(totals, 0)
    periods = written[0].rdd.glom().map(lambda rows: [r.period for r in rows]).collect()
    assert periods == [[f"day {i:03d}" for i in range(100)]]
    # Merging sorted partitions into one task would keep all their sorters in it.
    assert "Coalesce" not in written[0]._jdf.queryExecution().executedPlan().toString()

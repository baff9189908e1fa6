"""Ingest routes: raw works to flat rows, and the jobs that store them.

Three routes feed one corpus:

* **snapshot** - JSON dump files, one output per input file;
* **backfill** - cursor-paged responses, appended as Parquet;
* **daily** - offset-paged responses, appended as one headerless CSV file
  per run.

Each route's rows come from one lazy plan (parse, unnest, flatten) that Spark
runs in parallel over files or responses; the jobs below add the writes.
Reruns are safe: the appending jobs store the request each row came from and
skip requests already stored, and the snapshot job converts only files whose
content changed and stores them as new versions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksight import schemas
from worksight.functions.dates import parse_iso_date
from worksight.operators.normalize import flat_fields, harvested_items
from worksight.session import ensure_rdd_checkpoint_dir
from worksight.sources.dumps import dump_file_quarantine, dump_items, file_stem, json_files, with_dump_status
from worksight.sources.pages import parses_as_object

# CSV options that keep edge spaces, quotes and newlines intact on a round
# trip.  Spark's defaults trim edge white space on write and split rows at
# newlines on read.
CSV_WRITE_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "true",
    "escape": '"',
}
CSV_READ_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

ROUTE_COLUMNS = ["harvest_id", "doi", "title", "authors", "abstract", "creation_date", "update_date"]


def snapshot_rows(dump_files: DataFrame) -> DataFrame:
    """Flat rows of every readable ``*.json`` dump file, by the snapshot rules."""
    items = dump_items(dump_files)
    return items.select(
        file_stem(F.col("path")).alias("source_file"), *flat_fields(F.col("item"), "snapshot")
    )


def route_rows(api_pages: DataFrame, route: str | None = None) -> DataFrame:
    """Flat rows of usable responses, each request once, by each page's route rules.

    With ``route`` given only that route's responses are read.  The request
    columns are kept so that appends can skip requests already stored.
    """
    pages = api_pages if route is None else api_pages.where(F.col("route") == route)
    items = harvested_items(pages)
    rule = route if route is not None else F.col("route")
    return items.select(
        "route",
        "harvest_id",
        "request_cursor",
        "request_offset",
        *flat_fields(F.col("item"), rule),
        F.col("update_from").alias("update_date"),
    )


def backfill_rows(api_pages: DataFrame) -> DataFrame:
    """Rows the backfill route adds from cursor-paged responses."""
    return route_rows(api_pages, "backfill").select(*ROUTE_COLUMNS)


def daily_rows(api_pages: DataFrame) -> DataFrame:
    """Rows the daily route adds from offset-paged responses."""
    return route_rows(api_pages, "daily").select(*ROUTE_COLUMNS)


def typed_corpus(flat_works: DataFrame) -> DataFrame:
    """The corpus the analytics read: typed creation date and its year.

    Rows, repeats and DOIs stay as stored (union all); a NULL DOI or title
    becomes ''.  Text is never trimmed or case-folded.
    """
    day = parse_iso_date(F.col("creation_date"))
    return flat_works.select(
        F.coalesce("doi", F.lit("")).alias("doi"),
        F.coalesce("title", F.lit("")).alias("title"),
        "authors",
        "abstract",
        day.alias("creation_date"),
        F.year(day).alias("creation_year"),
        "route",
        "update_date",
        "source_file",
        "landed_at",
    )


# ---------------------------------------------------------------- jobs


def converted_files(dump_files: DataFrame) -> DataFrame:
    """Flat rows of every readable dump file with its ``fingerprint``.

    A file without works gives one row without ``item_index`` and ``doi``, so
    that its output says that it is empty.
    """
    files = with_dump_status(json_files(dump_files).select("path", "content")).where("readable")
    items = files.select(file_stem(F.col("path")).alias("source_file"), F.md5("content").alias("fingerprint"),
                         F.posexplode_outer("items").alias("item_index", "item"))
    rows = items.select("source_file", "fingerprint", "item_index", *flat_fields(F.col("item"), "snapshot"))
    return rows.withColumn("doi", F.when(F.col("item_index").isNotNull(), F.col("doi")))


def write_snapshot_outputs(rows: DataFrame, out_dir: str) -> None:
    """One Parquet output per dump file, named by its stem, which takes the place of earlier ones.

    Each conversion is stored as a new version, so nothing is deleted and a
    failed run leaves the version before; :func:`read_snapshot_outputs` reads
    the newest of each file.
    """
    (
        rows.withColumn("version", F.lit(f"{time.time_ns():020d}"))
        .repartition("source_file")
        .write.mode("append")
        .partitionBy("source_file", "version")
        .parquet(out_dir)
    )


SNAPSHOT_OUTPUT = T.StructType(
    [T.StructField("fingerprint", T.StringType()), T.StructField("item_index", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in [*schemas.FLAT_FIELDS, "source_file", "version"]]
)


def _newest_outputs(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The newest version of each file's output, and the fingerprint of what it was made from."""
    outputs = _read_if_stored(lambda: spark.read.schema(SNAPSHOT_OUTPUT).parquet(out_dir))
    return outputs and outputs.groupBy("source_file").agg(
        F.max_by("fingerprint", "version").alias("fingerprint"), F.max("version").alias("version"))


def read_snapshot_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The flat rows of every converted dump file, by its newest conversion."""
    rows = spark.read.schema(SNAPSHOT_OUTPUT).parquet(out_dir)
    newest = _newest_outputs(spark, out_dir).select("source_file", "version")
    return rows.join(newest, ["source_file", "version"], "left_semi").where("item_index IS NOT NULL").select(
        "source_file", *schemas.FLAT_FIELDS)


def read_ingested(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Route rows stored in ``corpus_dir``, batch appends and stream outputs alike.

    The folder is read recursively (stream outputs sit in per-batch
    sub-folders beside the batch files) with the stored-row schema.
    """
    return (
        spark.read.schema(schemas.INGESTED)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(corpus_dir)
    )


def run_snapshot_ingest(dump_files: DataFrame, out_dir: str, quarantine_dir: str) -> None:
    """Convert the dump files whose content is not stored yet, one output per file.

    Unreadable ones are listed once with their path; what an earlier, readable
    version of such a file gave stays.
    """
    spark = dump_files.sparkSession
    _list_once(dump_file_quarantine(dump_files), quarantine_dir)
    rows = converted_files(dump_files)
    newest = _newest_outputs(spark, out_dir)
    if newest is not None:
        ensure_rdd_checkpoint_dir(spark)
        rows = rows.join(newest, ["source_file", "fingerprint"], "left_anti").checkpoint()
        if rows.isEmpty():
            return
    write_snapshot_outputs(rows, out_dir)


def _list_once(bad: DataFrame, quarantine_dir: str) -> None:
    """Append the rows of ``bad`` that are not listed yet."""
    spark = bad.sparkSession
    bad = bad.distinct()
    listed = _read_if_stored(lambda: spark.read.schema(bad.schema).parquet(quarantine_dir))
    if listed is not None:
        same = [bad[c].eqNullSafe(listed[c]) for c in bad.columns]
        ensure_rdd_checkpoint_dir(spark)
        bad = bad.join(listed, same, "left_anti").checkpoint()
        if bad.isEmpty():
            return
    bad.write.mode("append").parquet(quarantine_dir)


def quarantine_unparseable(api_pages: DataFrame, quarantine_dir: str) -> None:
    """List the HTTP 200 responses whose body does not parse, each once."""
    bad = api_pages.where((F.col("http_status") == 200) & ~parses_as_object(F.col("body")))
    _list_once(bad.select("page_id", "harvest_id", "route", "request_cursor", "request_offset", "fetched_at"),
               quarantine_dir)


def _read_if_stored(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or nothing where its folder does not exist yet."""
    try:
        stored = read()
        stored.limit(1).count()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return stored


def _stored_requests(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    stored = _read_if_stored(lambda: read_route_csv(spark, path) if fmt == "csv" else read_ingested(spark, path))
    return stored and stored.select("harvest_id", "request_cursor", "request_offset").distinct()


def _new_requests_only(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    if stored is None:
        return rows
    keys = ["harvest_id", "request_cursor", "request_offset"]
    cond = [rows[k].eqNullSafe(stored[k]) for k in keys]
    return rows.join(stored, cond, "left_anti")


def append_backfill(api_pages: DataFrame, corpus_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """:func:`append_harvested` for the responses of the backfill route."""
    return append_harvested(api_pages.where(F.col("route") == "backfill"), corpus_dir, quarantine_dir)


def append_harvested(api_pages: DataFrame, corpus_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Append the works of requests not yet stored; returns rows added per harvest.

    The stored rows carry their request, so a rerun after a stop appends
    only what is missing.  With ``quarantine_dir``, HTTP 200 responses whose
    body does not parse are listed there, each once.
    """
    if quarantine_dir:
        quarantine_unparseable(api_pages, quarantine_dir)
    rows = route_rows(api_pages).select(*INGESTED_COLUMNS)
    fresh = _new_requests_only(rows, _stored_requests(api_pages.sparkSession, corpus_dir, "parquet"))
    return _write_and_count(fresh, lambda df: df.write.mode("append").parquet(corpus_dir))


def read_route_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless CSV written by :func:`append_daily`, values unchanged."""
    reader = spark.read.schema(schemas.INGESTED).option("pathGlobFilter", "*.csv")
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path).fillna("", subset=schemas.FLAT_FIELDS)


def append_daily(api_pages: DataFrame, out_dir: str, files: int = 1,
                 quarantine_dir: str | None = None) -> DataFrame:
    """Append daily rows of requests not yet stored as ``files`` headerless CSV files.

    Returns rows added per harvest.  Only the final write is narrowed to
    ``files`` tasks; parsing and flattening stay parallel.  With
    ``quarantine_dir``, HTTP 200 responses whose body does not parse are
    listed there, each once.
    """
    spark = api_pages.sparkSession
    if quarantine_dir:
        quarantine_unparseable(api_pages.where(F.col("route") == "daily"), quarantine_dir)
    rows = route_rows(api_pages, "daily").select(*INGESTED_COLUMNS)
    fresh = _new_requests_only(rows, _stored_requests(spark, out_dir, "csv"))

    def write(df: DataFrame) -> None:
        writer = df.repartition(files).write.mode("append")
        for k, v in CSV_WRITE_OPTIONS.items():
            writer = writer.option(k, v)
        writer.csv(out_dir)

    return _write_and_count(fresh, write)


INGESTED_COLUMNS = [f.name for f in schemas.INGESTED.fields]


def _write_and_count(fresh: DataFrame, write) -> DataFrame:
    """Write ``fresh`` once and report its rows per harvest.

    The rows are first checkpointed to the shared checkpoint folder: that
    cuts their lineage from the folder being appended to (which a cache
    would not survive, since writing a path invalidates plans reading it)
    and lets the count reuse them instead of parsing the responses again.
    Nothing is written when no request is new.  The report has one row per
    harvest of this run.
    """
    spark = fresh.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    fresh = fresh.checkpoint(eager=True)
    counts = fresh.groupBy("harvest_id").agg(F.count(F.lit(1)).alias("n_rows")).collect()
    if counts:
        write(fresh)
    return spark.createDataFrame(counts, "harvest_id bigint, n_rows bigint")


def scan_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All rows that the ingest jobs and streams stored below one folder, as ``flat_works`` rows.

    Snapshot, backfill and stream outputs are Parquet, the daily route's are
    headerless CSV files with the same columns.  Snapshot rows come from no
    request, so they have no route or update day of their own, and only the
    newest conversion of each dump file counts.
    """
    def rows(reader, suffix: str, read: str) -> DataFrame:
        reader = reader.schema(schemas.INGESTED).option("recursiveFileLookup", "true")
        stored = getattr(reader.option("pathGlobFilter", f"*.{suffix}"), read)(landing_dir)
        version = lambda part: F.regexp_extract("_metadata.file_path", "^(.*/source_file=[^/]*)/version=([^/]*)/", part)
        return stored.select(
            *schemas.FLAT_FIELDS,
            F.coalesce("route", F.lit("snapshot")).alias("route"),
            "update_date",
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
            version(1).alias("output"),
            version(2).alias("version"),
        )

    parquet = rows(spark.read, "parquet", "parquet")
    versions = parquet.where("output != ''").select("output", "version").distinct()
    newest = versions.groupBy("output").agg(F.max("version").alias("newest"))
    outdated = versions.join(newest, "output").where("version < newest")
    # Outputs of dump files without works have one row without fields.
    current = parquet.join(outdated, ["output", "version"], "left_anti").where("doi IS NOT NULL")
    csv = rows(spark.read.options(**CSV_READ_OPTIONS), "csv", "csv").fillna("", subset=schemas.FLAT_FIELDS)
    return current.unionByName(csv).drop("output", "version")


def write_corpus(corpus: DataFrame, out_dir: str) -> None:
    """Write the typed corpus as Parquet partitioned by ``creation_year``, replacing it whole.

    ``rebalance`` asks adaptive execution for evenly sized files per year
    instead of one file per task and year.
    """
    (
        corpus.hint("rebalance", "creation_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("creation_year")
        .parquet(out_dir)
    )

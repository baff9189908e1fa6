"""Snapshot dump files: one JSON document ``{"items": [work, ...]}`` per file.

The directory reader returns one row per ``*.json`` file with its bytes, as
Spark's ``binaryFile`` source does; the same columns arrive from a landed
table of dump files.  A file is *readable* when its bytes are UTF-8, it has
no byte-order mark, it parses as one JSON object and ``items`` is an array.
Anything else is quarantined and contributes no works.

A dump file is one JSON document, so one task parses it whole: a single
file must fit in an executor's memory.  Spark parallelises across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksight import schemas
from worksight.sources.pages import each_item, parses_as_object

JSON_SUFFIX = ".json"


def read_dump_directory(spark: SparkSession, path: str) -> DataFrame:
    """The ``*.json`` files directly inside ``path`` (not recursive), with their bytes."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*" + JSON_SUFFIX)
        .option("recursiveFileLookup", "false")
        .load(path)
    )


def json_files(dump_files: DataFrame) -> DataFrame:
    """Rows whose path ends in ``.json`` (case-sensitive)."""
    return dump_files.where(F.col("path").endswith(JSON_SUFFIX))


def _text(content: Column) -> Column:
    return content.cast("string")


def with_dump_status(dump_files: DataFrame) -> DataFrame:
    """Add ``readable`` and, for readable files, the parsed ``items``."""
    text = _text(F.col("content"))
    utf8 = F.is_valid_utf8(text)
    no_bom = ~text.startswith("\ufeff")
    syntax_ok = parses_as_object(text)
    texts = F.from_json(text, "items array<string>")["items"]
    items = F.coalesce(F.from_json(text, schemas.DUMP)["items"], each_item(texts))
    ok_so_far = F.coalesce(utf8 & no_bom & syntax_ok, F.lit(False))
    return (
        dump_files.withColumn("_items", F.when(ok_so_far, items))
        .withColumn("readable", ok_so_far & F.col("_items").isNotNull())
        .withColumn("items", F.when(F.col("readable"), F.col("_items")))
        .drop("_items")
    )


def dump_file_quarantine(dump_files: DataFrame) -> DataFrame:
    """``*.json`` files that cannot be read as one JSON document with ``items``."""
    status = with_dump_status(json_files(dump_files).select("path", "length", "content"))
    return status.where(~F.col("readable")).select("path", "length")


def file_stem(path: Column) -> Column:
    """Last path segment without its ``.json`` suffix."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.regexp_replace(name, r"\.json$", "")


def dump_items(dump_files: DataFrame) -> DataFrame:
    """One row per work of every readable ``*.json`` file: path, index, work."""
    status = with_dump_status(json_files(dump_files).select("path", "content"))
    return status.where(F.col("readable")).select(
        "path", F.posexplode("items").alias("item_index", "item")
    ).withColumn("item_index", F.col("item_index").cast("int"))


def scan_snapshot_items(dump_files: DataFrame) -> DataFrame:
    """Raw fields of every work in the readable dump files."""
    it = F.col("item")
    return dump_items(dump_files).select(
        F.col("path").alias("source_file"),
        "item_index",
        it["DOI"].alias("doi"),
        it["title"].alias("title"),
        F.when(it["author"].isNotNull(), F.size(it["author"])).alias("n_authors"),
        it["abstract"].alias("abstract"),
        it["created"]["date-time"].alias("created_date_time"),
    )

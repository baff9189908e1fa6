"""Readers for the landed tables, by name below a folder given by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worksight import schemas

TABLE_SCHEMAS = {
    "flat_works": schemas.FLAT_WORKS,
    "api_pages": schemas.API_PAGES,
    "dump_files": schemas.DUMP_FILES,
    "sentiment_requests": schemas.SENTIMENT_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` below ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table as Parquet (column pruning and pushdown apply)."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream of the Parquet files that land in it.

    A table stored as a folder streams every file that lands in it.  A table
    stored as one file streams that file from its parent folder (the file
    source watches folders), matched by name.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))

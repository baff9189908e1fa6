"""Shards of bounded size by extendible hashing, written as one folder each.

A row's hash bits are its address.  The directory starts with one shard for
all rows; only shards above the byte limit split, on the next bit, until each
fits.  A shard's name is ``h`` and its hash prefix, so adding rows later splits
full shards and leaves the others as they are.

A row's bytes are those of all its columns, written as text; nulls count none.
Equal rows cannot be split by hash; where their copies exceed the limit they
fill numbered pages, and a single row above the limit has a page of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksight.llm.expressions import stored
from worksight.session import new_run_dir

HASH_BITS = 60
# Bits looked ahead per pass over the sizes.
AHEAD = 12


def _prefix(address: Column, have: int, want: Column) -> Column:
    return F.call_function("shiftright", address, (F.lit(have) - want).cast("int"))


def _bits(address: Column, length: Column) -> Column:
    return F.concat(F.lit("h"), F.when(length > 0, F.lpad(F.bin(address), length, F.lit("0"))).otherwise(""))


def row_bytes(docs: DataFrame, columns: list[str]) -> Column:
    """Bytes of a row's ``columns`` as text."""
    return sum((F.coalesce(F.octet_length(docs[c].cast("string")), F.lit(0)).cast("long") for c in columns),
               F.lit(0).cast("long"))


def _directory(rest: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Per pass, the bits it looked at and the ``depth`` of the shard of each ``cell`` of them."""
    found, depth, total = [], 0, F.col("n_bytes") * F.col("copies")
    while not rest.isEmpty():
        last = min(depth + AHEAD, HASH_BITS)
        cell = _prefix(F.col("address"), HASH_BITS, F.lit(last)).alias("cell")
        cells = rest.groupBy(cell).agg(F.sum(total).alias("bytes"))
        levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth")
                              ).withColumn("prefix", _prefix(F.col("cell"), last, F.col("depth")))
        fits = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("all")).where(
            (F.col("all") <= limit) | (F.lit(last) == HASH_BITS))
        directory = stored(levels.join(fits, ["depth", "prefix"]).groupBy("cell").agg(
            F.min("depth").alias("depth")), "directory")
        found.append((last, directory))
        rest = stored(rest.withColumn("cell", cell).join(directory, "cell", "left_anti").drop("cell"), "rest")
        depth = last
    return found


def assign(docs: DataFrame, limit: int) -> DataFrame:
    """Each ``row`` of ``docs``, its ``n_bytes`` and the name of its ``shard`` of at most ``limit`` bytes."""
    values = [docs[c].cast("string") for c in docs.columns]
    hashed = F.xxhash64(*values, *(v.isNull() for v in values))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                       row_bytes(docs, docs.columns).alias("n_bytes"),
                       F.shiftrightunsigned(hashed, 64 - HASH_BITS).alias("address"))
    sizes = stored(rows.groupBy("address").agg(
        F.max("n_bytes").alias("n_bytes"), F.count(F.lit(1)).alias("copies")), "sizes")
    total = F.col("n_bytes") * F.col("copies")
    large = stored(sizes.where(total > limit).select("address"), "large")
    placed, depth = rows.join(large, "address", "left_anti"), F.lit(None).cast("int")
    for last, directory in _directory(sizes.where(total <= limit), limit):
        own = directory.select(F.col("cell").alias(f"cell_{last}"), F.col("depth").alias(f"depth_{last}"))
        placed = placed.join(own, _prefix(F.col("address"), HASH_BITS, F.lit(last)) == F.col(f"cell_{last}"), "left")
        depth = F.coalesce(depth, F.col(f"depth_{last}"))
    # Shards are ranges of addresses, so a task holds few shards and a shard few files.
    placed = placed.select("row", "n_bytes", "address", depth.alias("depth")).repartitionByRange("address").select(
        "row", "n_bytes", _bits(_prefix(F.col("address"), HASH_BITS, F.col("depth")), F.col("depth")).alias("shard"))
    if large.isEmpty():
        return placed
    # Copies are counted and made again page by page, so no task holds all of them.
    per_page = F.greatest(F.floor(F.lit(limit) / F.col("n_bytes")), F.lit(1))
    pages = (
        rows.join(large, "address", "left_semi").groupBy("address", "n_bytes", "row")
        .agg(F.count(F.lit(1)).alias("copies")).withColumn("per_page", per_page)
        .withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / F.col("per_page")))))
        .repartition("address", "page"))
    here = F.least(F.col("per_page"), F.col("copies") - F.col("page") * F.col("per_page"))
    return placed.unionByName(pages.select(
        "row", "n_bytes", F.concat(_bits(F.col("address"), F.lit(HASH_BITS)), F.lit("-"), F.col("page").cast("string"))
        .alias("shard"), F.explode(F.sequence(F.lit(1).cast("long"), here)).alias("copy")).drop("copy"))


def write_shards(docs: DataFrame, limit: int, folder: str | None = None) -> DataFrame:
    """Write ``docs``, all columns, into one folder per shard; returns the rows as written.

    The folders are Parquet partitions by ``shard``, which is also the added
    column.  ``folder`` must not exist yet; by default it is a new one below
    the checkpoint folder.
    """
    if "shard" in map(str.lower, docs.columns):
        raise ValueError("rename the column 'shard': it names the folders")
    folder = folder or new_run_dir(docs.sparkSession, "shards")
    rows = assign(docs, limit).select("row.*", "shard")
    rows.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder)

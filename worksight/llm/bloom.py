"""Bloom filters as constants inside column expressions.

A filter is built by a Spark aggregation and tested in place, so a table can
be searched for listed keys without joining or shuffling it.  Only the bits
come to the driver.  A filter of many keys has several parts of ``MAX_BITS``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksight.llm.expressions import stored

# 1 MiB.
MAX_BITS = 1 << 23
HASHES = 3


@dataclass(frozen=True)
class BloomFilter:
    """``parts``: the bits of each part in ``size`` (a power of two) longs, comma-joined."""

    parts: tuple[str, ...]
    size: int
    seed: int

    def may_contain(self, key: Column) -> Column:
        """False only for keys that were not added; null keys give false."""
        held = [_all_set(F.split(F.lit(words), ",").cast("array<bigint>"), key, self.size, self.seed)
                for words in self.parts]
        found, part = held[0], _part(key, len(held), self.seed)
        for i, answer in enumerate(held[1:], 1):
            found = F.when(part == i, answer).otherwise(found)
        return found


def _part(key: Column, n_parts: int, seed: int) -> Column:
    """Which part of a filter ``key`` belongs to."""
    return F.pmod(F.xxhash64(key, F.lit(seed + HASHES)), F.lit(n_parts).cast("long"))


def _places(key: Column, size: int, seed: int) -> list[Column]:
    return [F.xxhash64(key, F.lit(seed + i)).bitwiseAND(F.lit(64 * size - 1).cast("long"))
            for i in range(HASHES)]


def _all_set(bits: Column, key: Column, size: int, seed: int) -> Column:
    hits = [F.getbit(F.get(bits, F.shiftrightunsigned(h, 6).cast("int")),
                     h.bitwiseAND(F.lit(63)).cast("int")) == 1
            for h in _places(key, size, seed)]
    return key.isNotNull() & reduce(lambda a, b: a & b, hits)


def _longs(bits: int) -> int:
    """Longs that hold at least ``bits``, within ``MAX_BITS``; a power of two."""
    return 1 << max(0, (min(MAX_BITS, max(64, bits)) - 1).bit_length() - 6)


def _distinct(keys: DataFrame, column: str) -> DataFrame:
    return keys.select(keys[column].alias("key")).where("key is not null").distinct()


def _set_bits(keys: DataFrame, size: int, seed: int, n_parts: int = 1) -> DataFrame:
    """The longs (``word``, ``bits``) that have a bit set, those of one part after another's."""
    first = _part(F.col("key"), n_parts, seed) * (64 * size) if n_parts > 1 else F.lit(0).cast("long")
    places = F.explode(F.array(*(first + place for place in _places(F.col("key"), size, seed))))
    return (
        keys.select(places.alias("place"))
        .groupBy(F.shiftrightunsigned("place", 6).alias("word"))
        .agg(F.bit_or(F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int")
        )).alias("bits"))
    )


def build(keys: DataFrame, column: str, bits_per_key: int = 16, seed: int = 0) -> BloomFilter:
    """A filter over the distinct non-null values of ``keys[column]``, as large as they need."""
    keys = _distinct(keys, column)
    bits = keys.count() * bits_per_key
    n_parts = max(1, -(-bits // MAX_BITS))
    size = _longs(-(-bits // n_parts))
    found = {row["word"]: row["bits"] for row in _set_bits(keys, size, seed, n_parts).toLocalIterator()}
    return BloomFilter(tuple(",".join(str(found.get(part * size + i, 0)) for i in range(size))
                             for part in range(n_parts)), size, seed)


def membership(keys: DataFrame, column: str, bits_per_key: int = 16) -> Callable[[Column], Column]:
    """A condition that is false only for keys that are not among ``keys[column]``.

    The filter's bits reach the tasks as the value of a subquery.  They are no
    part of the query's text, which the driver keeps several copies of.  There is
    one part at most, so very many keys give more false hits, never a miss.
    """
    spark, keys = keys.sparkSession, _distinct(keys, column)
    size = _longs(keys.count() * bits_per_key)
    every = spark.range(size).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    longs = _set_bits(keys, size, 0).unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    packed = stored(longs.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")), "filter")
    return lambda key: _all_set(packed.scalar(), key, size, 0)


def keep_possible(rows: DataFrame, key: str, keys: DataFrame, column: str, bits_per_key: int = 16) -> DataFrame:
    """``rows`` whose ``key`` may be among ``keys[column]``."""
    return rows.where(membership(keys, column, bits_per_key)(F.col(key)))

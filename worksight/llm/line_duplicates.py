"""Lines that stood before in the corpus, exactly or but for one character.

A segment join finds the near ones.  A line splits into one segment more than
the edits allowed, so of two lines one edit apart, one half is equal: the
first halves, or the last ones of lines whose lengths differ by one at most.
The index is keyed by length, half and its characters; each line probes it for
its own length and for lines one shorter.  Candidates are verified by a banded
bit-parallel edit distance.

Where more than ``CROWD`` lines share a half they are not paired.  Instead each
of them is looked up with one character of its other half left out, which finds
the same links in proportion to the characters.

Lines are ordered by document id (nulls first), row and position.  Those with an
earlier twin are duplicates.  Rows that share an id, or have none, stay apart: of
equal rows the first keeps its lines.  Lines under ``SHORTEST`` characters need an exact
twin; lines without a word are never duplicates.  Null texts are one such line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worksight.llm.expressions import stored

EDITS = 1
SHORTEST = 16
CROWD = 32
# Texts with a character left out are compared by two polynomial hashes: prime and base.
HASHES = ((2147483647, 1000003), (2147483629, 911382323))
# Left-out texts handed on at a time.
BATCH = 1 << 18


def within(a: str, b: str, edits: int = EDITS) -> bool:
    """Whether ``edits`` insertions, deletions or substitutions turn ``a`` into ``b``.

    After j characters of ``b``, bit k of ``alive[d]`` says that they match the first
    j - edits + k characters of ``a`` with d edits.  Other lengths can't match.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start, least = 0, min(len(a), len(b))
    while start < least and a[start : start + 32] == b[start : start + 32]:
        start += 32
    a, b = a[start:], b[start:]
    while min(len(a), len(b)) > 32 and a[-32:] == b[-32:]:
        a, b = a[:-32], b[:-32]
    band = range(2 * edits + 1)
    inside = (1 << len(band)) - 1
    alive = [((2 << d) - 1) << edits & inside for d in range(edits + 1)]
    for j, char in enumerate(b):
        same = sum(1 << k for k in band if 0 <= j - edits + k < len(a) and a[j - edits + k] == char)
        before, alive = alive, []
        for d in range(edits + 1):
            now = before[d] & same
            if d:
                now |= before[d - 1] | before[d - 1] >> 1 | alive[d - 1] << 1 & inside
            alive.append(now)
        if not any(alive):
            return False
    return bool(alive[edits] >> (len(a) - len(b) + edits) & 1)


def _lines(texts: DataFrame) -> DataFrame:
    lines = texts.select("id", "row", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("at", "line"))
    key = F.when(F.col("line").rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.md5("line")))
    return lines.withColumn("key", key)


def _halves(line: Column) -> Column:
    """Index keys for the line's own length, then probes for lines one shorter."""
    n = F.length(line)
    def keys(length: Column, longer: bool) -> list[Column]:
        half = F.floor(length / 2).cast("int")
        parts = (F.substring(line, F.lit(1), half), F.substring(line, -(length - half), length - half))
        return [F.struct(F.xxhash64(length, F.lit(i), part).alias("half"), F.lit(i).alias("side"),
                         F.lit(longer).alias("longer")) for i, part in enumerate(parts)]
    return F.when(n >= SHORTEST, F.array(*keys(n, False), *keys(n - 1, True)))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [within(a.as_py(), b.as_py()) for a, b in zip(batch["line_a"], batch["line_b"])]
        yield batch.select(["later"]).filter(pa.array(near, pa.bool_()))


def _paired(few: DataFrame, texts: DataFrame) -> DataFrame:
    """Later lines of the verified pairs in halves that few lines share."""
    own = few.where("not longer").select("half", F.col("key").alias("a"), F.col("first").alias("first_a"))
    other = few.select("half", F.col("key").alias("b"), F.col("first").alias("first_b"), "longer")
    pairs = own.join(other, "half").where("a != b and (longer or a < b)").select(
        "a", "b", F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("later")
    ).distinct()
    end = lambda name: texts.select(F.col("key").alias(name), F.col("line").alias(f"line_{name}"))
    return (pairs.join(end("a"), "a").join(end("b"), "b").select("later", "line_a", "line_b")
            .mapInArrow(_verified, "later binary"))


@lru_cache(maxsize=2)
def _powers(base: int, prime: int, doublings: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    for _ in range(doublings):
        powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
    return powers


def left_out(text: str) -> tuple[int, np.ndarray]:
    """Hash of ``text``, and those of the texts that leave out its first, second, ... character."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64) + 1
    whole, without = 0, np.zeros(len(codes), np.int64)
    for prime, base in HASHES:
        terms = codes * _powers(base, prime, len(codes).bit_length())[: len(codes)] % prime
        until = np.cumsum(terms)
        total = int(until[-1]) if len(codes) else 0
        # The characters behind the gap move up by one place.
        rest = (until - terms + (total - until) % prime * pow(base, -1, prime)) % prime
        whole, without = whole << 31 | total % prime, without << 31 | rest
    return whole, without


def _gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per line the hashes it is looked up by; ``place`` 0 compares lines of different lengths."""
    def made(batch, places, hashes):
        ends = np.cumsum([0, *map(len, places)]).astype(np.int32)
        pairs = pa.StructArray.from_arrays([np.concatenate(places).astype(np.int32), np.concatenate(hashes)], ["place", "left"])
        return pa.RecordBatch.from_arrays([*batch.drop_columns(["rest"]).columns, pa.ListArray.from_arrays(ends, pairs)],
                                          [*(n for n in batch.schema.names if n != "rest"), "gaps"])

    for batch in batches:
        start, size, places, hashes = 0, 0, [], []
        for i, (text, longer) in enumerate(zip(batch["rest"], batch["longer"])):
            whole, without = left_out(text.as_py())
            if longer.as_py():
                hashes.append(np.unique(without))
                places.append(np.zeros(len(hashes[-1]), np.int32))
            else:
                hashes.append(np.concatenate([[whole], without]).astype(np.int64))
                places.append(np.arange(len(hashes[-1])))
            size += len(places[-1])
            if size > BATCH or i + 1 == batch.num_rows:
                yield made(batch.slice(start, i + 1 - start), places, hashes)
                start, size, places, hashes = i + 1, 0, [], []


def _looked_up(many: DataFrame, texts: DataFrame) -> DataFrame:
    """Later lines among those that crowd at one half, by leaving out one character."""
    length = F.length("line") - F.col("longer").cast("int")
    half = F.floor(length / 2).cast("int")
    rest = F.when(F.col("side") == 0, F.substring("line", half + 1, F.length("line"))).otherwise(
        F.substring("line", F.lit(1), F.length("line") - (length - half)))
    crowd = many.join(texts, "key").select("key", "first", "half", "longer", rest.alias("rest"))
    gaps = T.ArrayType(T.StructType([T.StructField("place", T.IntegerType()), T.StructField("left", T.LongType())]))
    # Substitutions leave equal texts at one place; an insertion leaves the shorter line's rest.
    met = crowd.mapInArrow(_gaps, T.StructType([*crowd.drop("rest").schema.fields, T.StructField("gaps", gaps)])).select(
        "key", "first", "half", "longer", F.inline("gaps"))
    earliest = met.groupBy("half", "place", "left").agg(
        F.min(F.when(~F.col("longer"), F.col("first"))).alias("own"),
        F.min(F.when(F.col("longer"), F.col("first"))).alias("one_longer"),
        F.count(F.lit(1)).alias("n")).where("n > 1")
    rival = F.when((F.col("place") == 0) & ~F.col("longer"), F.col("one_longer")).otherwise(F.col("own"))
    return met.join(earliest, ["half", "place", "left"]).where(rival < F.col("first")).select(
        F.col("key").alias("later"))


def _duplicates(numbered: DataFrame) -> DataFrame:
    """:func:`duplicates` of rows with ``id``, ``row`` (unique) and ``text``, keeping ``row``."""
    lines = _lines(numbered)
    # Row numbers are read from this table alone, as they may differ when made again.
    places = stored(lines.select("id", "row", "at", "key", _halves(F.col("line")).alias("halves")), "lines")
    order = F.struct("id", "row", "at")
    distinct = stored(places.where("key is not null").groupBy("key").agg(
        F.min(order).alias("first"), F.any_value("halves").alias("halves")), "distinct-lines")
    halves = distinct.select("key", "first", F.explode("halves").alias("h")).select("key", "first", "h.*")
    shared = halves.groupBy("half").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(~F.col("longer"), 1)).alias("n_own")).where(
        "n > 1 and n_own > 0").select("half", "n")
    met = stored(halves.join(shared, "half"), "shared-halves")
    # The keys grow with the corpus, so they are merged with the lines, not sent to every task.
    wanted = met.select("key").distinct().hint("merge")
    texts = stored(lines.join(wanted, "key", "left_semi").groupBy("key").agg(
        F.min("line").alias("line")), "met-lines")
    later = _paired(met.where(F.col("n") <= CROWD), texts).unionByName(
        _looked_up(met.where(F.col("n") > CROWD), texts)).distinct().withColumn("near", F.lit(True))
    repeated = distinct.join(later, distinct["key"] == later["later"], "left").select(
        "key", "first", F.coalesce("near", F.lit(False)).alias("near"))
    again = F.coalesce(F.col("near") | ~order.eqNullSafe(F.col("first")), F.lit(False)) & F.col("key").isNotNull()
    return places.select("id", "row", "at", "key").join(repeated, "key", "left").groupBy("id", "row").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_list(F.when(again, F.col("at")))).alias("duplicates"))


def duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``n_lines`` and the positions (from 0) of its ``duplicates``."""
    numbered = docs.select(docs[id_col].alias("id"), F.monotonically_increasing_id().alias("row"), docs[text_col].alias("text"))
    return _duplicates(numbered).select(F.col("id").alias(id_col), "n_lines", "duplicates")


def drop_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with their duplicate lines taken out of the texts; null texts stay null."""
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")),
                      "numbered-documents")
    found = _duplicates(numbered.select(F.col("doc")[id_col].alias("id"), "row", F.col("doc")[text_col].alias("text")))
    kept = F.array_join(F.filter(F.split(F.col("doc")[text_col], "\n"),
                                 lambda _, i: ~F.array_contains("duplicates", i)), "\n")
    return numbered.join(found.select("row", "duplicates"), "row").select(
        *(kept.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))

"""Near-duplicate embeddings by Euclidean hashing and exact cosine checks.

Vectors are scaled to length 1, so that a cosine is a distance.  Each of several
tables projects them on random directions and cuts every projection into steps of
one width; vectors with the same steps share a bucket.  Vectors of a cosine of
``SIMILARITY`` share one in some table with a probability of ``RECALL``, closer
ones almost surely.  Both the steps in a key and the tables grow with the
logarithm or a small power of the number of vectors, so buckets stay small.

Copies may be very many, so they are not compared pair by pair.  Vectors within
half the allowed angle of a bucket's hub form a ball, in which all are linked.
What the hubs turned away forms balls of its own, and the rest are balls of one.
Balls that meet in a bucket are compared by centre and radius; where these leave
it open, their vectors are compared in blocks.  So every link that counts has
been proven, by its cosine or by the angles of its ball.

Exact copies count as links.  A vector that is null, zero or holds a missing or
non-finite entry links with nothing, not even its copies.  Shorter vectors than
the longest end in zeros.  Ids may repeat or be missing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksight.llm.components import connected
from worksight.llm.expressions import stored

SIMILARITY = 0.95
RECALL = 0.995
# Width of a step, and how often two vectors share one: at SIMILARITY, and at right angles.
WIDTH = 2.0
# Unlike vectors that a vector may meet in one table, on average.
STRANGERS = 0.25
ROUNDS = 4
BLOCK = 2048
# Angles are trusted to so much; closer cases are left to the cosines.
MARGIN = 1e-6
REACH = math.acos(SIMILARITY)


def share_of_steps(distance: float, width: float = WIDTH) -> float:
    """How often two points so far apart fall into one step of a random projection."""
    t = width / distance
    return math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def table_sizes(vectors: int) -> tuple[int, int]:
    """Tables and projections per table for so many vectors."""
    steps = max(1, math.ceil(math.log(max(1, vectors / STRANGERS)) / -math.log(share_of_steps(math.sqrt(2)))))
    together = share_of_steps(math.sqrt(2 - 2 * SIMILARITY)) ** steps
    return math.ceil(math.log(1 - RECALL) / math.log1p(-together)), steps


def _units(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1 as rows, and whether each can be."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    filled = np.arange(dims) < np.where(column.is_null(), 0, lengths)[:, None]
    rows = np.zeros((len(column), dims))
    rows[filled] = values
    largest = np.abs(rows).max(axis=1, initial=0)
    sound = np.isfinite(largest) & (largest > 0)
    rows = np.where(sound[:, None], rows, 1) / np.where(sound, largest, 1)[:, None]
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None], sound


def _named(dims: int) -> Callable:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, sound = _units(batch["vector"], dims)
            nodes = [hashlib.blake2b((row + 0.0).tobytes(), digest_size=16).digest() if ok else None
                     for row, ok in zip(units, sound)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(nodes, pa.binary()), batch["vector"]],
                                             ["id", "node", "vector"])
    return name


def _bucketed(dims: int, tables: int, steps: int) -> Callable:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(11)
        directions, shifts = rng.normal(size=(dims, tables * steps)), rng.uniform(0, WIDTH, tables * steps)
        factors = rng.integers(1, 1 << 62, tables * steps) * 2 + 1
        for batch in batches:
            cells = np.floor((_units(batch["vector"], dims)[0] @ directions + shifts) / WIDTH).astype(np.int64)
            found = (cells * factors).reshape(len(batch), tables, steps).sum(axis=2)
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(found.tolist(), pa.list_(pa.int64()))],
                                             ["node", "keys"])
    return keys


def _angles(dims: int) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (_units(batch["vector_a"], dims)[0] * _units(batch["vector_b"], dims)[0]).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array(np.arccos(np.clip(cosines, -1, 1)))], ["a", "b", "angle"])
    return measure


def _measured(pairs: DataFrame, nodes: DataFrame, dims: int) -> DataFrame:
    """``pairs`` of nodes ``a`` and ``b`` with the ``angle`` between them."""
    end = lambda name: nodes.select(F.col("node").alias(name), F.col("vector").alias(f"vector_{name}"))
    return pairs.select("a", "b").join(end("a"), "a").join(end("b"), "b").mapInArrow(
        _angles(dims), "a binary, b binary, angle double")


def _meetings(nodes: DataFrame, dims: int) -> DataFrame:
    """``node`` and ``bucket``, for buckets with several nodes."""
    tables, steps = table_sizes(nodes.count())
    keys = nodes.select("node", "vector").mapInArrow(_bucketed(dims, tables, steps), "node binary, keys array<bigint>")
    cells = stored(keys.select("node", F.posexplode("keys").alias("place", "key")).select(
        "node", F.xxhash64("place", "key").alias("bucket")), "buckets")
    several = cells.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(cells.join(several, "bucket", "left_semi"), "meetings")


def _balls(meetings: DataFrame, nodes: DataFrame, dims: int) -> DataFrame:
    """``node``, the centre of its ``ball`` and the ``angle`` to it, for every node that meets another."""
    rank = F.struct(F.xxhash64("node").alias("rank"), "node")
    left, found = meetings, None
    for _ in range(ROUNDS):
        hubs = left.groupBy("bucket").agg(F.min(rank)["node"].alias("hub"))
        # The hub that a node meets most often is likely near it.
        meets = left.join(hubs, "bucket").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("times"))
        best = meets.groupBy("node").agg(
            F.max_by("hub", F.struct("times", -F.xxhash64("hub").cast("double"), "hub")).alias("hub"))
        near = stored(_measured(best.select(F.col("node").alias("a"), F.col("hub").alias("b")), nodes, dims)
                      .where(F.col("angle") < REACH / 2 - MARGIN)
                      .select(F.col("a").alias("node"), F.col("b").alias("ball"), "angle"), "balls")
        found = near if found is None else found.unionByName(near)
        left = stored(left.join(near, "node", "left_anti"), "turned-away")
        if left.isEmpty():
            break
    alone = left.select("node").distinct().select("node", F.col("node").alias("ball"), F.lit(0.0).alias("angle"))
    return stored(found.unionByName(alone), "balls")


def _compared(dims: int) -> Callable:
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        units = _units(table["vector"].combine_chunks(), dims)[0]
        weights = table["weight"].to_numpy()
        first = table["first"].to_numpy(zero_copy_only=False)
        alike = units[first] @ units[~first].T >= SIMILARITY
        links = np.zeros(len(table), np.int64)
        links[first], links[~first] = alike @ weights[~first], weights[first] @ alike
        return pa.table({"a": table["a"], "b": table["b"], "node": table["node"], "links": links}).filter(links > 0)
    return compare


def _open_links(pairs: DataFrame, members: DataFrame, dims: int) -> DataFrame:
    """For balls ``a`` and ``b``: their nodes that have ``links`` to the other's, compared in blocks."""
    blocks = lambda size: F.ceil(F.col(size) / BLOCK).cast("int")
    every = lambda size: F.explode(F.sequence(F.lit(0), blocks(size) - 1))
    own = lambda size: F.pmod(F.xxhash64("node"), blocks(size)).cast("int")
    sides = [
        pairs.join(members, pairs[side] == members["ball"]).select(
            "a", "b", "node", "weight", "vector", F.lit(side == "a").alias("first"),
            own(f"size_{side}").alias(f"block_{side}"), every(f"size_{other}").alias(f"block_{other}"))
        for side, other in (("a", "b"), ("b", "a"))]
    return sides[0].unionByName(sides[1]).groupBy("a", "b", "block_a", "block_b").applyInArrow(
        _compared(dims), "a binary, b binary, node binary, links bigint")


def _linked(nodes: DataFrame, dims: int) -> DataFrame:
    """``node``, its ``links`` to rows with other vectors, and the smallest ``id`` its component has."""
    meetings = _meetings(nodes, dims)
    placed = _balls(meetings, nodes, dims)
    members = stored(placed.join(nodes, "node"), "members")
    balls = stored(members.groupBy("ball").agg(
        F.max("angle").alias("radius"), F.count(F.lit(1)).alias("size"), F.sum("weight").alias("weight"),
        F.min("id").alias("id")), "ball-sizes")
    cells = stored(meetings.join(placed, "node").select("bucket", "ball").distinct(), "ball-buckets")
    pairs = cells.select("bucket", F.col("ball").alias("a")).join(
        cells.select("bucket", F.col("ball").alias("b")), "bucket").where("a < b").select("a", "b").distinct()
    end = lambda name: balls.select(F.col("ball").alias(name), *(
        F.col(c).alias(f"{c}_{name}") for c in ("radius", "size", "weight")))
    apart = _measured(pairs, nodes, dims).join(end("a"), "a").join(end("b"), "b")
    reach = F.col("radius_a") + F.col("radius_b")
    apart = stored(apart.where(F.col("angle") - reach < REACH + MARGIN).withColumn(
        "sure", F.col("angle") + reach < REACH - MARGIN), "near-balls")
    sure = apart.where("sure")
    detail = stored(_open_links(apart.where("not sure"), members, dims), "links")
    whole = sure.select(F.col("a").alias("ball"), F.col("weight_b").alias("more")).unionByName(
        sure.select(F.col("b").alias("ball"), F.col("weight_a").alias("more"))
    ).groupBy("ball").agg(F.sum("more").alias("more"))
    roots = stored(connected(sure.select("a", "b").unionByName(detail.select("a", "b").distinct())), "roots")
    named = balls.join(roots.withColumnRenamed("node", "ball"), "ball", "left").withColumn(
        "root", F.coalesce("root", "ball"))
    lowest = named.groupBy("root").agg(F.min("id").alias("lowest"))
    named = stored(named.join(lowest, "root").join(whole, "ball", "left").select(
        "ball", "lowest", (F.col("weight") + F.coalesce("more", F.lit(0))).alias("near")), "ball-links")
    single = detail.groupBy("node").agg(F.sum("links").alias("links"))
    return members.select("node", "ball", "weight").join(named, "ball").join(single, "node", "left").select(
        "node", (F.col("near") - F.col("weight") + F.coalesce("links", F.lit(0))).alias("links"), "lowest")


def near_duplicates(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, and the smallest id that links lead to."""
    id_type, vector_type = (vectors.schema[c].dataType.simpleString() for c in (id_col, vector_col))
    plain = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    dims = plain.agg(F.max(F.size("vector"))).first()[0] or 0
    named = stored(plain.mapInArrow(_named(max(dims, 1)), f"id {id_type}, node binary, vector {vector_type}"), "vectors")
    nodes = stored(named.where("node is not null").groupBy("node").agg(
        F.any_value("vector").alias("vector"), F.count(F.lit(1)).alias("weight"), F.min("id").alias("id")), "nodes")
    links = nodes.select("node", "weight", F.col("id").alias("own")).join(_linked(nodes, max(dims, 1)), "node", "left").select(
        "node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.when(F.col("links").isNull(), F.col("own")).otherwise(F.col("lowest")).alias("component"))
    return named.select("id", "node").join(links, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component")).alias("component_id"))

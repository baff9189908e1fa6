"""Near-duplicate documents by order min hash, prefix filter and banded alignment.

A text is its sequence of five-word shingles, each labelled with its
occurrence number.  Every sketch function keeps the ``KEPT`` shingles with the
smallest hashes *in text order*, so texts agree on it only if they share those
shingles and their order: it follows edit similarity, not just shared words.

Texts that agree on a sketch are compared with a hub of their bucket rather
than with each other, so a group of any size costs a few comparisons per text.
Buckets of texts that agree on two and three functions have hubs too: there
the texts that an unlike hub turned away meet one like them.  A candidate pair
is linked if the shingles that align make up ``SIMILARITY`` of the distinct
shingles of both texts.  Linked texts and exact copies form groups.

Hubs find most links, not all.  So texts of different groups that may still be
alike are compared one by one.  Put in one order for all texts, rare ones first,
two texts' shingles can only reach ``SIMILARITY`` if their first ones meet: that
prefix filter loses no pair, whatever the order.

Texts of one to four words are one shingle.  Null and empty texts are copies
of each other.  Rows may repeat and ids may be null or repeated.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksight.llm import bloom
from worksight.llm.components import connected
from worksight.llm.expressions import bind, stored, windows, words

SHINGLE = 5
SIMILARITY = 0.8
FUNCTIONS = 12
KEPT = 3
# Buckets take the texts that agree on so many neighbouring functions.
LEVELS = (1, 2, 3)
# Texts that tell which shingles are common, and how many of those are put last.
SAMPLED = 4_000
COMMON = 100_000
PROFILE = 256
# Texts that share a shingle are paired only after a look at their profiles if there are more than so many.
MANY = 64
# Shingles of one class that this look tells apart.
COUNTED = 4
# Odd multipliers, one per sketch function, that each put hashes in another order.
ORDERS = np.random.default_rng(5).integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) | np.uint64(1)


def shingles(text: Column) -> Column:
    """Hashes of the five-word shingles of ``text``, in order."""
    return bind(words(text), lambda w: F.when(
        F.size(w).between(1, SHINGLE - 1), F.array(F.xxhash64(w))
    ).otherwise(windows(w, SHINGLE, F.xxhash64)))


def _text_id(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _arrays(column: pa.Array) -> Iterator[np.ndarray]:
    values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
    offsets = column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:]))


def labelled(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` made distinct: the k-th occurrence of one gets a value of its own."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(hashes) else order
    if len(first) == len(hashes):
        return hashes
    occurrence = np.arange(len(hashes)) - np.repeat(first, np.diff(np.r_[first, len(hashes)]))
    out = np.empty_like(hashes)
    out[order] = ranked + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return out


def sketch(hashes: np.ndarray) -> list[int]:
    """One value per sketch function from a text's shingle hashes; none for no shingles."""
    if not len(hashes):
        return []
    distinct, out = labelled(hashes), []
    for order in ORDERS:
        ranked = distinct * order
        kept = (np.sort(np.argpartition(ranked, KEPT)[:KEPT]) if len(ranked) > KEPT
                else np.arange(len(ranked)))
        value = 0
        for shingle in distinct[kept].tolist():
            value = (value ^ shingle) * 0x100000001B3 & 0xFFFFFFFFFFFFFFFF
        out.append(value - (1 << 63))
    return out


def _distinct(hashes: np.ndarray) -> np.ndarray:
    return hashes[np.sort(np.unique(hashes, return_index=True)[1])]


def alignment(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Distinct shingles that align in order, as a share of those of either text.

    A shingle counts where it first stands, so a line repeated many times does
    not make texts alike.  Matches farther off the diagonal than two texts of
    similarity ``least`` can be shifted are left out.  Each shingle matches one
    place at most, so the best alignment is the longest rising run of places.
    """
    a, b = _distinct(a), _distinct(b)
    total = len(a) + len(b)
    band = total - 2 * least * total / (1 + least) + 1
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    aligned = len(places)
    if aligned < least * (total - aligned):
        return aligned / (total - aligned) if total else 0.0
    if (np.diff(places) < 0).any():
        tails: list[int] = []
        for place in places.tolist():
            k = bisect_left(tails, place)
            tails[k:k + 1] = [place]
        aligned = len(tails)
    return aligned / (total - aligned)


def overlap(total: float, least: float = SIMILARITY) -> int:
    """Shingles that two texts with ``total`` distinct ones must share to be alike."""
    return int(np.ceil(total * least / (1 + least) - 1e-6))


def prefix(hashes: np.ndarray, common: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, int]:
    """The first distinct shingles, of which one at least stands in every text alike.

    ``common`` shingles (sorted) come last, by their ``ranks``; the others go by
    hash.  Also gives the number of distinct shingles.
    """
    distinct = np.unique(hashes)
    n = len(distinct)
    # A text alike has SIMILARITY times as many shingles at least.
    size = n - overlap(n * (1 + SIMILARITY)) + 1 if n else 0
    if not len(common):
        return distinct[:size], n
    at = np.minimum(np.searchsorted(common, distinct), len(common) - 1)
    known = common[at] == distinct
    rare = distinct[~known]
    if len(rare) < size:
        last = at[known]
        rare = np.r_[rare, common[last[np.argsort(ranks[last])]]]
    return rare[:size], n


def profile(hashes: np.ndarray) -> bytes:
    """How many distinct shingles fall into each of ``PROFILE`` classes.

    Two texts share no more shingles than their profiles do, so most pairs that
    have only a passage in common are told apart by a fraction of their size.
    """
    counts = np.bincount((np.unique(hashes) % np.uint64(PROFILE)).astype(np.int64), minlength=PROFILE)
    # A text too long for small counts gets a profile that rules out nothing.
    return (counts if counts.max() < 0xFFFF else np.full(PROFILE, 0xFFFF)).astype("<u2").tobytes()


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose profiles leave room for as many shared shingles as they need."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[name].to_pylist()), "<u2").reshape(-1, PROFILE)
                for name in ("profile_a", "profile_b"))
        total = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
        shared = np.minimum(a, b).sum(axis=1, dtype=np.int64)
        yield batch.select(["a", "b"]).filter(pa.array(shared >= total * SIMILARITY / (1 + SIMILARITY) - 1e-6))


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Profiles as bits, ``COUNTED`` for each class, of which as many are set as it has shingles."""
    for batch in batches:
        counts = np.frombuffer(b"".join(batch["profile"].to_pylist()), "<u2").reshape(-1, PROFILE)
        bits = np.packbits((counts[:, :, None] > np.arange(COUNTED)).reshape(len(counts), -1), axis=1).view(np.int64)
        # A profile that rules out nothing has no outline.
        outlines = [None if count.max() == 0xFFFF else own for count, own in zip(counts, bits)]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(outlines, pa.list_(pa.int64()))], ["node", "outline"])


def _common(docs: DataFrame, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles that several of a sample of texts share, and their ranks, the rarest first."""
    share = max(1, docs.count() // SAMPLED)
    texts = docs.select(docs[text_col].alias("text")).where(
        F.pmod(F.xxhash64("text"), F.lit(share)) == 0).distinct()
    rows = (texts.select(F.explode(F.array_distinct(shingles(F.col("text")))).alias("shingle"))
            .groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 2")
            .orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toArrow())
    found = rows["shingle"].to_numpy()[::-1].astype(np.int64).view(np.uint64)
    ranks = np.argsort(found)
    return found[ranks], ranks


def _sketcher(common: np.ndarray, ranks: np.ndarray) -> Callable:
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([sketch(h) for h in _arrays(batch["hashes"])], pa.list_(pa.int64()))
            firsts = [prefix(h, common, ranks) for h in _arrays(batch["hashes"])]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["node"], values,
                 pa.array([p.view(np.int64) for p, _ in firsts], pa.list_(pa.int64())),
                 pa.array([n for _, n in firsts], pa.int32()),
                 pa.array([profile(h) for h in _arrays(batch["hashes"])], pa.binary())],
                ["id", "node", "sketch", "prefix", "size", "profile"])
    return sketches


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = [alignment(a, b) >= SIMILARITY
                 for a, b in zip(_arrays(batch["hashes_a"]), _arrays(batch["hashes_b"]))]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(alike, pa.bool_())],
                                         ["a", "b", "alike"])


def _candidates(nodes: DataFrame) -> DataFrame:
    """Distinct pairs of a bucket's hub (``b``) and another text in the bucket (``a``)."""
    values = F.col("sketch")
    buckets = F.flatten(F.array(*(
        windows(values, agreeing, lambda *v, n=agreeing: F.xxhash64(*v, F.lit(n)))
        for agreeing in LEVELS)))
    keyed = nodes.select("node", F.explode(F.transform(
        buckets, lambda value, i: F.struct(value.alias("value"), i.alias("place")))).alias("at"))
    # Each place ranks texts anew, so a text meets other hubs in its other buckets.
    ranked = F.struct(F.xxhash64("node", "at.place").alias("rank"), "node")
    hubs = (keyed.groupBy("at").agg(F.min(ranked).alias("hub"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("at", F.col("hub.node").alias("hub")))
    return (keyed.join(hubs, "at").where("node != hub")
            .select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())


def _separated(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of texts under different roots whose shingles may reach ``SIMILARITY``."""
    placed = stored(nodes.join(roots, "node", "left").select(
        "node", F.xxhash64(F.coalesce("root", "node")).alias("root"), "size", "prefix"), "prefixes")
    keys = placed.select("root", F.explode("prefix").alias("shingle"))
    # Most shingles stand in one group only and are done with here.
    meeting = stored(keys.groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), (F.count(F.lit(1)) > MANY).alias("often"))
        .where("low != high").select("shingle", "often"), "meeting-shingles")
    each = placed.select("node", "root", "size", F.posexplode("prefix").alias("place", "shingle"))
    met = stored(bloom.keep_possible(each, "shingle", meeting, "shingle").join(meeting, "shingle"), "meetings")
    pairs, often = _meeting_pairs(met.where("not often")), met.where("often")
    if not often.isEmpty():
        # Texts around a large group would each be paired with all of it.
        outlines = often.select("node").distinct().join(nodes, "node").select("node", "profile").mapInArrow(
            _outlines, "node binary, outline array<bigint>")
        beyond = sum((F.bit_count(F.get("outline_a", F.lit(i)).bitwiseAND(F.bitwise_not(F.get("outline_b", F.lit(i)))))
                      for i in range(PROFILE * COUNTED // 64)), F.lit(0))
        pairs = pairs.union(_meeting_pairs(often.join(outlines, "node"), F.coalesce(beyond, F.lit(0))))
    return pairs.distinct()


def _meeting_pairs(met: DataFrame, beyond: Column | int = 0) -> DataFrame:
    """Pairs that share a shingle; at least ``beyond`` shingles of the first text are not in the second."""
    end = lambda name: met.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in met.columns if c != "shingle"))
    # Shared shingles must lie at the first one that meets or after it.
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    needed = (F.col("size_a") + F.col("size_b")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    return end("a").join(end("b"), "shingle").where(
        (F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b")) & (left >= needed)
        & (F.col("size_a") - beyond >= needed)
    ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def _alike(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Those of ``pairs`` whose texts are alike."""
    brief = lambda name: nodes.select(
        F.col("node").alias(name), F.col("size").alias(f"size_{name}"), F.col("profile").alias(f"profile_{name}"))
    pairs = stored(pairs.join(brief("a"), "a").join(brief("b"), "b").mapInArrow(_possible, "a binary, b binary"),
                   "possible-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = ends.join(nodes.select("node", "id"), "node").select("node", F.col("id").alias("of"))
    texts = stored(
        docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"),
                    _text_id(docs[text_col]).alias("node"))
        .join(wanted, "node").where(F.col("id").eqNullSafe(F.col("of"))).select("node", "text"),
        "candidate-texts")
    # Copies without an id, or under one id, can't be told apart; one of them will do.
    if not texts.groupBy("node").count().where("count > 1").isEmpty():
        texts = stored(texts.dropDuplicates(["node"]), "candidate-texts")
    end = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(end("a"), "a").join(end("b"), "b").select(
        "a", "b", shingles(F.col("text_a")).alias("hashes_a"),
        shingles(F.col("text_b")).alias("hashes_b"))
    return (both.mapInArrow(_verified, "a binary, b binary, alike boolean")
            .where("alike").select("a", "b"))


def _roots(docs: DataFrame, sketched: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``node`` and ``root`` of every text that is alike to another."""
    nodes = stored(sketched.groupBy("node").agg(
        *(F.any_value(c).alias(c) for c in ("sketch", "prefix", "size", "profile")), F.min("id").alias("id")), "nodes")
    pairs = stored(_candidates(nodes), "candidate-pairs")
    roots = stored(connected(_alike(docs, nodes, pairs, id_col, text_col)), "roots")
    apart = stored(_separated(nodes, roots), "separated-pairs")
    more = stored(_alike(docs, nodes, apart, id_col, text_col), "more-links")
    if more.isEmpty():
        return roots
    return connected(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, and the smallest id of its group.

    ``text_id`` tells apart different texts under one id, and ``root`` tells apart
    groups without an id or with the same smallest id.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    sketched = stored(
        docs.select(docs[id_col].alias("id"), _text_id(docs[text_col]).alias("node"),
                    shingles(docs[text_col]).alias("hashes"))
        .mapInArrow(_sketcher(*_common(docs, text_col)),
                    f"id {id_type}, node binary, sketch array<bigint>, prefix array<bigint>, size int, profile binary"),
        "sketches")
    roots = _roots(docs, sketched, id_col, text_col)
    members = sketched.select("id", "node").join(roots, "node", "left").select(
        "id", "node", F.coalesce("root", "node").alias("root"))
    named = members.groupBy("root").agg(F.min("id").alias("group_id"))
    return members.join(named, "root").select(
        F.col("id").alias(id_col), "group_id", F.col("node").alias("text_id"), "root")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group, all columns as they were."""
    # A group keeps a row with its smallest id; texts without an id come last.
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("kept_id"),
                     F.col("text_id").alias("kept_text"), "n")
    kept = stored(groups(docs, id_col, text_col).groupBy("root", id_col, "text_id")
                  .agg(F.count(F.lit(1)).alias("n")).groupBy("root").agg(F.min(order).alias("first"))
                  .select("first.kept_id", "first.kept_text", "first.n"), "kept")
    same = docs[id_col].eqNullSafe(kept["kept_id"]) & (_text_id(docs[text_col]) == kept["kept_text"])
    once = docs.join(kept.where("n = 1"), same, "left_semi")
    repeated = kept.where("n > 1")
    if repeated.isEmpty():
        return once
    rows = docs.join(repeated, same, "left_semi").select(
        docs[id_col].alias("id"), _text_id(docs[text_col]).alias("node"),
        F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return once.unionByName(rows.groupBy("id", "node").agg(F.first("row").alias("row")).select("row.*"))

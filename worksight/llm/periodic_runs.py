"""Periodic runs of words, found through string synchronising sets.

A run is a longest stretch of words that repeats every ``period`` words, for
example a phrase copied over and over.  Comparing a text with itself at every
distance would cost the square of its length.  Instead, positions are selected
at scales of 1, 2, 4, ... words: a position is selected if the window hash at
either of its ends is the smallest between them.  That depends on nearby words
alone, so a run has the same positions selected in each of its periods, and two
neighbouring selected positions with the same context propose its period.

Windows inside runs of much smaller periods look alike everywhere, so they are
never selected; these runs were found at the scales before.  Every proposal is
confirmed word by word.  Hashes are 64 bits wide: only if two different windows
had the same hash could a run be missed, and none can be reported wrongly.

Null and empty texts have no words and no runs.  Rows with repeated or missing
ids are each judged alone.  A text must fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A run repeats its period so often, and has so many words, at least.
REPEATS = 4
LEAST_WORDS = 6
# Words whose runs are searched together.
TOGETHER = 1 << 20
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)

RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _mixed(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """One hash of two neighbouring windows from theirs."""
    value = left * np.uint64(0x9E3779B97F4A7C15) + right
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    count = len(values)
    padded = np.full(-(-count // width) * width, NEVER)
    padded[:count] = values
    blocks = padded.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_come[:count - width + 1], so_far[width - 1:count])


def _selected(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose window of ``scale`` words has the smallest hash at one of its ends."""
    periodic = runs[(runs[:, 2] * REPEATS <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    depth = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(depth, periodic[:, 0], 1)
    np.add.at(depth, periodic[:, 1] - scale + 1, -1)
    ranked = np.where(np.cumsum(depth[:-1]) > 0, NEVER, hashes)
    lowest = _lowest(ranked, scale + 1)
    return np.flatnonzero((lowest != NEVER) & (
        (lowest == ranked[:len(lowest)]) | (lowest == ranked[scale:])))


def _proposals(contexts: np.ndarray, at: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """A place and a period for each stretch that seems to repeat every ``scale`` to ``2 * scale`` words."""
    order = at[np.argsort(contexts[at], kind="stable")]
    gap = np.diff(order)
    near = (np.diff(contexts[order]) == 0) & (gap >= scale) & (gap < 2 * scale)
    place, period = order[:-1][near], gap[near]
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    # Neighbours in one run overlap by a period at least, so one of them will do.
    new = np.r_[True, (np.diff(period) != 0) | (np.diff(place) > 2 * scale)][:len(place)]
    return zip(place[new].tolist(), period[new].tolist())


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements ``a`` and ``b`` share."""
    done, step, end = 0, 32, min(len(a), len(b))
    while done < end:
        differ = a[done:min(done + step, end)] != b[done:min(done + step, end)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 4
    return end


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``start``, ``end`` and ``period`` of every run that repeats ``REPEATS`` times.

    ``words`` are numbers, and no run has more than ``longest`` of them.
    """
    runs = np.empty((0, 3), np.int64)
    hashes, scale = _mixed(words.astype(np.uint64), np.uint64(1)), 1
    while REPEATS * scale <= longest:
        contexts = _mixed(hashes[:-scale], hashes[scale:])
        found = {(-1, -1, -1)}
        for place, period in _proposals(contexts, _selected(hashes, scale, runs), scale):
            start = place - _alike(words[:place][::-1], words[:place + period][::-1])
            end = place + period + _alike(words[place:], words[place + period:])
            if end - start >= REPEATS * period:
                found.add((start, end, period))
        runs = np.r_[runs, np.array(sorted(found)[1:], np.int64).reshape(-1, 3)]
        hashes, scale = contexts, scale * 2
    return runs


def _runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, which is a list of words."""
    numbers: dict[bytes, int] = {}
    # A number of its own ends every text, so no run crosses into the next one.
    ends = np.cumsum([len(words) + 1 for words in texts])
    joined = np.empty(ends[-1], np.int64)
    for k, (words, end) in enumerate(zip(texts, ends)):
        joined[end - 1 - len(words):end - 1] = [numbers.setdefault(w, len(numbers)) for w in words]
        joined[end - 1] = -1 - k
    runs = find_runs(joined, max(map(len, texts)))
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    of = np.searchsorted(ends, runs[:, 0], side="right")
    return [runs[a:b] - [end - 1 - len(words), end - 1 - len(words), 0] for words, end, a, b in zip(
        texts, ends, np.searchsorted(of, np.arange(len(texts))), np.searchsorted(of, np.arange(len(texts)), "right"))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words`` joined by spaces, with the first period of each run alone."""
    if not len(runs):
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, end, period in runs:
        kept[start + period:end] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept))


def _alike_sized(texts: list[list[bytes]]) -> Iterator[list[int]]:
    """Places of texts of about one length, so that short ones are not searched at large scales."""
    group, size, scale = [], 0, -1
    for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if group and (size > TOGETHER or len(texts[i]).bit_length() != scale):
            yield group
            group, size = [], 0
        group.append(i)
        size, scale = size + len(texts[i]), len(texts[i]).bit_length()
    if group:
        yield group


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Splitting bytes parts words at ASCII white space alone.
        texts = [(text or b"").split() for text in batch["text"].cast(pa.binary()).to_pylist()]
        runs: list = [None] * len(texts)
        for group in _alike_sized(texts):
            for i, found in zip(group, _runs_of([texts[i] for i in group])):
                runs[i] = found
        listed = [[{"start": a, "length": b - a, "period": p} for a, b, p in found.tolist()] for found in runs]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(listed, RUNS),
             pa.array([_collapsed(w, r) for w, r in zip(texts, runs)], pa.binary()).cast(pa.string())],
            ["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, its ``runs`` in text order, and the text with one period of each run left.

    A run has the number of its first word (from 0), its ``length`` in words and its
    ``period``.  ``collapsed`` joins the words that are left by single spaces.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        _judge, f"id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    ).withColumnRenamed("id", id_col)

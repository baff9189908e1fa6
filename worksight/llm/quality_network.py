"""A small convolutional network over bytes that tells good texts from poor ones.

Learned filters slide over the bytes of the whole text.  Each filter's highest
answer in an overlapping chunk says how strongly its pattern is there; a linear
layer turns a chunk's answers into a score, and the mean over all chunks gives
one probability.  Beside its value, each byte tells the network whether the
``ECHO`` bytes before it stood earlier in the text, so that repetition has a
pattern too.  Training needs a bounded sample only and runs in numpy; scoring
runs on the executors.

Null and empty texts are scored as a text of padding alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 4
FILTERS = 8
# A chunk is two neighbouring steps, so chunks overlap by half.
STEP = 256
ECHO = 24
SYMBOLS = 512
# Labelled texts that are learned from, how often, and how many in one training step.
MAX_LABELLED = 2_500
EPOCHS = 6
BATCH_TEXTS = 16


@dataclass
class Network:
    filters: np.ndarray  # (WIDTH, SYMBOLS, FILTERS)
    bias: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (FILTERS,)
    offset: np.ndarray  # (1,)

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.filters, self.bias, self.weights, self.offset


def symbols(text: str) -> np.ndarray:
    """Byte values of ``text``, plus 256 where the bytes before it are an echo."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    out = np.zeros(max(len(data), STEP) + WIDTH - 1, np.int32)
    out[: len(data)] = data
    if len(data) > ECHO:
        rolling = _rolling(data)
        # Every fourth window is remembered; an echo of some length meets one of them.
        seen, first = np.unique(rolling[::4], return_index=True)
        at = np.minimum(np.searchsorted(seen, rolling), len(seen) - 1)
        echo = (seen[at] == rolling) & (4 * first[at] < np.arange(len(rolling)))
        out[ECHO - 1 : len(data)] += 256 * echo
    return out


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of each run of ``ECHO`` bytes, from differences of one running sum."""
    n = len(data)
    base = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, 0x100000001B3, np.uint64)]))
    total = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * base[:n])])
    # Brought to a common power, so equal runs have equal hashes wherever they stand.
    return (total[ECHO:] - total[:-ECHO]) * base[: n - ECHO + 1][::-1]


def _chunk_peaks(net: Network, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest answer of each filter in each chunk, and where it is."""
    n = len(x) - WIDTH + 1
    answers = net.filters[0][x[:n]]
    for k in range(1, WIDTH):
        answers = answers + net.filters[k][x[k : k + n]]
    steps = np.arange(0, n, STEP)
    peaks = np.maximum.reduceat(answers, steps, axis=0)
    peaks = np.maximum(peaks[:-1], peaks[1:]) if len(peaks) > 1 else peaks
    return peaks, answers


def score(net: Network, text: str) -> float:
    peaks, _ = _chunk_peaks(net, symbols(text))
    chunks = np.maximum(peaks + net.bias, 0) @ net.weights + net.offset
    return float(1 / (1 + np.exp(-np.clip(chunks.mean(), -30, 30))))


def _gradients(net: Network, text: np.ndarray, label: float, weight: float) -> tuple[np.ndarray, ...]:
    peaks, answers = _chunk_peaks(net, text)
    active = np.maximum(peaks + net.bias, 0)
    logit = (active @ net.weights + net.offset).mean()
    error = weight * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) / len(peaks)
    to_peak = error * net.weights * (active > 0)
    filters = np.zeros_like(net.filters)
    for chunk in range(len(peaks)):
        begin = chunk * STEP
        best = begin + answers[begin : begin + 2 * STEP].argmax(axis=0)
        for k in range(WIDTH):
            np.add.at(filters[k], (text[best + k], np.arange(FILTERS)), to_peak[chunk])
    return filters, to_peak.sum(axis=0), error * active.sum(axis=0), np.array([error * len(peaks)])


def train(texts: list[str], labels: list[int], seed: int = 3) -> Network:
    """Fit a network by Adam; both labels weigh the same in total."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32),
                  np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32),
                  np.zeros(1, np.float32))
    share = np.mean(labels) if labels else 0.5
    if not 0 < share < 1:
        net.weights[:] = 0
        net.offset[:] = 4 * (2 * share - 1)
        return net
    inputs = [symbols(t) for t in texts]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters]
    t = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(inputs))
        for start in range(0, len(order), BATCH_TEXTS):
            batch, t = order[start : start + BATCH_TEXTS], t + 1
            sums = [sum(g) / len(batch) for g in zip(*(
                _gradients(net, inputs[i], labels[i], 0.5 / (share if labels[i] else 1 - share))
                for i in batch))]
            rate = 0.02 * (1 - epoch / EPOCHS)
            for p, g, (m, v) in zip(net.parameters, sums, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)
    return net


def fit(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Network:
    """Train on at most ``MAX_LABELLED`` rows of ``labelled`` (``id``, ``label`` 0 or 1)."""
    sample = labelled.where("id is not null and label in (0, 1)").orderBy(
        F.xxhash64("id"), "id", "label").limit(MAX_LABELLED)
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(sample), "id").orderBy("id", "label").select("text", "label")
    return train(*map(list, zip(*rows.toLocalIterator()))) if not rows.isEmpty() else train([], [])


def scores(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and the ``score`` of its whole text, between 0 (poor) and 1 (good)."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(net, text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.float64())], ["id", "score"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"id {id_type}, score double").withColumnRenamed("id", id_col)

"""Embedding whitening from the exact characteristic polynomial of the scatter matrix.

Vectors are quantised to whole numbers, so their sums and products are exact in
whatever order tasks add them, and a rerun gives the same components to the last
bit.  The scatter matrix of the distinct vectors is reduced to Hessenberg form
modulo many primes, in one task per few primes, which gives its characteristic
polynomial modulo each; the Chinese remainder theorem joins these to the true
coefficients.  All its roots are real, so the signs of its shifted coefficients
tell how many roots lie above any number, and halving intervals isolates the
largest ones to ``ROOT_BITS`` bits.  Inverse iteration with as many digits finds
their null vectors, also where eigenvalues are close or equal.

The driver holds one matrix of a row and a column per dimension, whatever the
number of vectors.  Vectors with a missing or non-finite entry, or one too large
for a long, are left out.  Shorter vectors than the longest end in zeros.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksight.llm.expressions import stored

STEPS_PER_UNIT = 256
COMPONENTS = 4
ROOT_BITS = 128
DIGITS = 60
PRIMES_PER_TASK = 16


def quantised(vector: Column) -> Column:
    """``vector`` in whole steps; null if an entry is missing or has no such number."""
    steps = F.transform(vector, lambda c: c.cast("double") * STEPS_PER_UNIT)
    sound = F.forall(steps, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < 2.0**63), F.lit(False)))
    return F.when(sound, F.transform(steps, lambda c: F.floor(c)))


def _rows(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` exactly."""
    largest = int(np.abs(x).max(initial=0))
    if largest * largest * len(x) < 1 << 53:
        return (x.astype(float).T @ x.astype(float)).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a task's vectors: their number, each entry, and each product of two entries."""
    total = None
    for batch in batches:
        if len(batch):
            x = _rows(batch["x"])
            # A leading 1 makes the number and the sums products, too.
            products = _products(np.c_[np.ones(len(x), np.int64), x])
            total = products if total is None else total + products
    if total is not None:
        upper = total[np.triu_indices(len(total))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(upper)), pa.int64()), pa.array(map(Decimal, map(int, upper)), pa.decimal128(38))],
            ["place", "total"])


def scatter(fit_list: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors ``x``, their sums, and the scatter matrix times that number, all exact."""
    sums = fit_list.mapInArrow(_moments, "place bigint, total decimal(38,0)").groupBy("place").agg(
        F.sum("total").alias("total")).collect()
    matrix = np.zeros((dims + 1, dims + 1), object)
    rows, columns = np.triu_indices(dims + 1)
    for place, total in sums:
        i, j = rows[place], columns[place]
        matrix[i, j] = matrix[j, i] = int(total)
    n, s = matrix[0, 0], matrix[0, 1:]
    return n, s, n * matrix[1:, 1:] - np.outer(s, s)


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every n below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes(bits: float) -> list[int]:
    """The largest primes below 2**31 whose product has more than ``bits`` bits."""
    found, candidate = [], (1 << 31) - 1
    while sum(map(math.log2, found)) <= bits:
        if _is_prime(candidate):
            found.append(candidate)
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(t - matrix) modulo a prime below 2**31, the constant first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        rows = k + np.flatnonzero(h[k:, k - 1])
        if not len(rows):
            continue
        h[[k, rows[0]]] = h[[rows[0], k]]
        h[:, [k, rows[0]]] = h[:, [rows[0], k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    # The polynomial of each leading block follows from those of the smaller ones.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    below = np.ones(size, np.int64)
    for k in range(size):
        if k:
            below[:k] = below[:k] * h[k, k - 1] % p
        taken = (h[:k + 1, k] * below[:k + 1] % p)[:, None] * blocks[:k + 1] % p
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - taken.sum(axis=0)) % p
    return blocks[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t - matrix), the constant first, of a matrix without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # No coefficient exceeds the value at -1 of the polynomial with all roots alike.
    moduli = primes(size * math.log2(1 + trace // size + 1) + 2)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch["p"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["p"], pa.array(found, pa.list_(pa.int64()))], ["p", "residues"])

    tasks = -(-len(moduli) // PRIMES_PER_TASK)
    rows = spark.createDataFrame([(p,) for p in moduli], "p bigint").repartition(tasks).mapInArrow(
        residues, "p bigint, residues array<bigint>").collect()
    product, totals = math.prod(moduli), [0] * (size + 1)
    for p, found in rows:
        rest = product // p
        weight = rest * pow(rest, -1, p)
        totals = [total + weight * value for total, value in zip(totals, found)]
    totals = [total % product for total in totals]
    return [total - product if 2 * total > product else total for total in totals]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots exceed ``bound``, if all are real: the sign changes of the shifted polynomial."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += bound * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest roots, repeated ones repeatedly, if none is negative."""
    degree = len(polynomial) - 1
    top = -polynomial[-2] + 1
    bits = max(0, ROOT_BITS - top.bit_length())
    scaled = [c << bits * (degree - k) for k, c in enumerate(polynomial)]
    positive = roots_above(polynomial, 0)
    found = []
    for rank in range(1, count + 1):
        low, high = 0, top << bits
        while rank <= positive and high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= rank else (low, middle)
        with localcontext(prec=DIGITS):
            found.append(Decimal(high) / (1 << bits) if rank <= positive else Decimal(0))
    return found


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``x`` with ``matrix @ x == right``; a pivot of zero counts as a very small one."""
    m = np.c_[matrix, right]
    size = len(matrix)
    tiny = max(abs(v) for v in matrix.ravel()) * Decimal(10) ** -DIGITS or Decimal(1)
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(m[i, k]))
        m[[k, pivot]] = m[[pivot, k]]
        m[k, k] = m[k, k] or tiny
        m[k + 1:, k:] -= np.outer(m[k + 1:, k] / m[k, k], m[k, k:])
    x = np.zeros(size, object)
    for k in reversed(range(size)):
        x[k] = (m[k, size] - m[k, k + 1:size] @ x[k + 1:]) / m[k, k]
    return x


def unit_null_vectors(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """A unit eigenvector for each of ``roots``, at right angles to those before."""
    found: list[np.ndarray] = []
    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        for rank, root in enumerate(roots):
            shifted = exact - np.diag([root] * len(matrix))
            vector = np.array([Decimal(1) / (1 + (i + rank) % len(matrix)) for i in range(len(matrix))], object)
            for _ in range(20):
                last, vector = vector, _solved(shifted, vector)
                for other in found:
                    vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
                vector = vector * (1 if max(vector, key=abs) > 0 else -1)
                if max(abs(v) for v in vector - last) < Decimal("1e-25"):
                    break
            found.append(vector)
    return np.array(found, float).reshape(len(found), -1)


@dataclass(frozen=True)
class Whitening:
    """What fitting found: ``variances`` (of quantised entries) and ``explained`` go with the rows of ``components``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: list[float]
    explained: list[float]


def with_steps(vectors: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """``vectors`` that can be used, with their whole steps ``x``, all as long as the longest."""
    usable = vectors.withColumn("x", quantised(F.col(vector_col))).where("x is not null")
    dims = usable.agg(F.max(F.size("x"))).first()[0] or 0
    return usable.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x")))), dims


def fit(fit_list: DataFrame, dims: int, count: int = COMPONENTS) -> Whitening:
    """The first ``count`` components of distinct vectors ``x``; fewer if there are fewer dimensions."""
    n, sums, matrix = scatter(fit_list, dims)
    count = min(count, dims)
    if not n or not count:
        return Whitening(n, sums, np.zeros((0, dims)), [], [])
    trace = int(np.trace(matrix))
    roots = largest_roots(characteristic_polynomial(fit_list.sparkSession, matrix), count)
    return Whitening(n, sums, unit_null_vectors(matrix, roots), [float(r / n / n) for r in roots],
                     [float(r / trace) if trace else 0.0 for r in roots])


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` coordinates of ``x``, one per component, and its ``deviation``.

    ``deviation`` is the squared distance of n * x from the sums, exact, and null
    beyond a long.  A coordinate along which the vectors don't vary is null.
    """
    n, sums = fitted.n, fitted.sums.astype(np.int64)
    spread = n * np.sqrt(np.array(fitted.variances))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            off = n * _rows(batch["x"]) - sums
            squares = (off * off).sum(axis=1)
            too_large = (off.astype(float) ** 2).sum(axis=1) >= 2.0**63
            along = off.astype(float) @ fitted.components.T
            coordinates = [[v / s if s else None for v, s in zip(row, spread)] for row in along.tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(squares, pa.int64(), mask=too_large),
                 pa.array(coordinates, pa.list_(pa.float64()))], ["row", "deviation", "whitened"])

    rest = [c for c in vectors.columns if c != "x"]
    row = F.struct(*rest)
    packed = vectors.select(row.alias("row"), "x")
    return packed.mapInArrow(
        project, f"row {packed.schema['row'].dataType.simpleString()}, deviation bigint, whitened array<double>",
    ).select("row.*", "deviation", "whitened")


def identity_error(whitened: DataFrame, fitted: Whitening) -> float | None:
    """Largest entry of the covariance of ``whitened`` minus the identity; null without varying components."""
    varying = [k for k, v in enumerate(fitted.variances) if v]
    of = lambda k: F.get("whitened", F.lit(k))
    entries = [F.abs(F.covar_pop(of(i), of(j)) - float(i == j)) for i in varying for j in varying if i <= j]
    return whitened.agg(F.array_max(F.array(*entries))).first()[0] if entries else None


def whitened_rows(vectors: DataFrame, id_col: str, vector_col: str, count: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, with the fit's figures.

    Each distinct quantised vector counts once in the fit, however many rows have it.
    """
    usable, dims = with_steps(vectors.select(F.col(id_col), F.col(vector_col)), vector_col)
    distinct = stored(usable.select("x").distinct(), "fit-list")
    fitted = fit(distinct, dims, count)
    error = identity_error(whiten(distinct.select("x", F.lit(0).alias("one")), fitted), fitted)
    numbers = F.array(*map(F.lit, fitted.explained)) if fitted.explained else F.array().cast("array<double>")
    return whiten(usable.drop(vector_col), fitted).select(
        id_col, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        id_col, (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(numbers, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))

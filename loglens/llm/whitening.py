"""Whitening of embeddings: directions of greatest variance, scaled so that each varies by one.

The covariance matrix is never formed. Every task reduces its centred vectors to a small triangle by
QR, one block after another, and triangles are merged level by level until few are left:

    R of (A over B)  =  R of (R_A over R_B over one row for the distance between the means of A and B)

The driver receives at most ``FAN_IN`` triangles, whose size depends on the number of dimensions alone.
There Householder reflections turn the last triangle into a bidiagonal matrix. Its singular values come
from differential quotient-difference steps with shifts (dqds), which keep even tiny ones accurate, and each
direction from a twisted factorisation, which solves for a vector from both ends towards its
largest entry.

Input: a table with an id and a vector column; other columns are ignored. Vectors that are null or hold
null or non-finite entries are left out, as are those whose length differs from the most frequent one (the
longer wins a tie). Vectors are fitted as whole numbers, ``floor(scale * entry)``, and each distinct one
counts once, so copies have no weight. Repeated rows each get their own result. An empty table, or one
whose vectors are all equal, has no directions and gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import materialize

SCALE = 256
COMPONENTS = 4
# Triangles that one task merges, and the most that the driver receives.
FAN_IN = 16
# Vectors reduced at once in a task.
BLOCK_ROWS = 4096
_EPS = np.finfo(float).eps
_LONG_MAX = (1 << 63) - 1


# --- triangles of centred rows ---------------------------------------------------------------------------

@dataclass
class Triangle:
    """Vectors seen so far: their number, exact sums (as Python integers) and the R of their centred rows."""

    n: int
    sums: np.ndarray
    r: np.ndarray

    def merged(self, other: Triangle) -> Triangle:
        apart = np.array([float(s) for s in self.sums]) / self.n - np.array([float(s) for s in other.sums]) / other.n
        between = apart * np.sqrt(self.n / (self.n + other.n) * other.n)
        r = np.linalg.qr(np.vstack([self.r, other.r, between]), mode="r")
        return Triangle(self.n + other.n, self.sums + other.sums, r)


def triangle_of(rows: np.ndarray) -> Triangle:
    """The triangle of a block of whole-number vectors, centred on the block's own mean."""
    low = (rows & 0xFFFFFFFF).sum(axis=0).astype(object)
    sums = (rows >> 32).sum(axis=0).astype(object) * (1 << 32) + low
    mean = np.array([float(s) for s in sums]) / len(rows)
    return Triangle(len(rows), sums, np.linalg.qr(rows - mean, mode="r"))


_TRIANGLE_SCHEMA = "n bigint, sums array<string>, r array<double>"


def _to_batch(t: Triangle) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([t.n], pa.int64()), pa.array([[str(s) for s in t.sums]], pa.list_(pa.string())),
         pa.array([t.r.ravel()], pa.list_(pa.float64()))], ["n", "sums", "r"])


def _from_row(n: int, sums: list[str], r) -> Triangle:
    return Triangle(n, np.array([int(s) for s in sums], dtype=object), np.asarray(r, dtype=float).reshape(-1, len(sums)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = triangle_of(_matrix(batch.column(0).slice(start, BLOCK_ROWS)))
            total = total.merged(part) if total else part
    if total:
        yield _to_batch(total)


def _reduce_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch.to_pylist():
            part = _from_row(**row)
            total = total.merged(part) if total else part
    if total:
        yield _to_batch(total)


def triangle_of_table(vectors: DataFrame) -> Triangle | None:
    """The triangle of all rows of a table with one column of whole-number vectors; None if it is empty."""
    parts = vectors.rdd.getNumPartitions()
    triangles = vectors.mapInArrow(_reduce_rows, _TRIANGLE_SCHEMA)
    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        triangles = triangles.repartition(parts).mapInArrow(_reduce_triangles, _TRIANGLE_SCHEMA)
    total = None
    for row in triangles.collect():  # at most FAN_IN rows
        part = _from_row(row.n, row.sums, row.r)
        total = total.merged(part) if total else part
    return total


# --- bidiagonal form, singular values and vectors --------------------------------------------------------

def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper diagonal of ``Q^T r P``, with the reflections whose product is ``P``."""
    d = r.shape[1]
    a = np.zeros((d, d))
    a[:min(d, len(r))] = r[:d]
    right = []

    def reflection(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(d - 1):
        v = reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        w = reflection(a[k, k + 1:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
        right.append(w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, greatest first.

    A step with a shift below the smallest value keeps all numbers positive and so loses no accuracy. The shift
    is a sure bound: the reciprocal of the trace of the inverse, which a step without shift yields.
    """
    found: list[float] = []
    parts = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in upper], 0.0)]
    negligible = (10 * _EPS) ** 2
    while parts:
        q, e, base = parts.pop()
        while q:
            if len(q) == 1 or e[-1] <= negligible * (base + q[-1]):
                found.append(base + q.pop())
                if e:
                    e.pop()
                continue
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= negligible * (base + min(q[i], q[i + 1]))), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], base))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if q[0] < q[-1]:  # small values leave at the end
                q, e = q[::-1], e[::-1]
            shift = _safe_shift(q, e)
            while (step := _shifted_step(q, e, shift)) is None:
                shift = shift / 2 if shift > _EPS * (base + q[-1]) else 0.0
            (q, e), base = step, base + shift
    return np.array(sorted(found, reverse=True))


def _safe_shift(q: list[float], e: list[float]) -> float:
    d, inverse_trace = q[0], 0.0
    for following, off in zip(q[1:], e):
        if d <= 0:
            return 0.0
        inverse_trace += 1 / d
        d *= following / (d + off)
    return (1 - 1e-12) / (inverse_trace + 1 / d) if d > 0 else 0.0


def _shifted_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step, or None when the shift was too great."""
    d, new_q, new_e = q[0] - shift, [], []
    for following, off in zip(q[1:], e):
        if d < 0:
            return None
        pivot = d + off
        ratio = following / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def _uncoupled_parts(diagonal: np.ndarray, upper: np.ndarray) -> list[slice]:
    """Stretches of a bidiagonal matrix between upper entries too small to matter."""
    largest = np.abs(diagonal).max() + np.abs(upper).max(initial=0.0)
    cuts = np.flatnonzero(np.abs(upper) <= _EPS * largest) + 1
    return [slice(i, j) for i, j in zip([0, *cuts], [*cuts, len(diagonal)])]


def leading_right_vectors(diagonal: np.ndarray, upper: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest squared singular values of a bidiagonal matrix and their unit right vectors
    (columns). Values that are zero but for rounding are left out."""
    parts = _uncoupled_parts(diagonal, upper)
    values = [squared_singular_values(diagonal[p], upper[p.start:p.stop - 1]) for p in parts]
    ranked = sorted(((v, k) for k, part in enumerate(values) for v in part), key=lambda pair: (-pair[0], pair[1]))
    least = (10 * len(diagonal) * _EPS) ** 2 * ranked[0][0]
    ranked = [pair for pair in ranked[:count] if pair[0] > least]
    vectors = np.zeros((len(diagonal), len(ranked)))
    for k, p in enumerate(parts):
        at = [i for i, (_, part) in enumerate(ranked) if part == k]
        if at:
            vectors[p, at] = _twisted_vectors(diagonal[p], upper[p.start:p.stop - 1], [ranked[i][0] for i in at])
    return np.array([v for v, _ in ranked]), vectors


def _twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: list[float]) -> np.ndarray:
    """Right vectors of a coupled stretch for some of its squared singular values, in falling order.

    For each value the factorisations from the top and from the bottom meet at a twist, the place where the
    remainder is least. Of values that nearly agree, later ones twist elsewhere until what is left
    beside the earlier vectors is large enough to be a direction of its own.
    """
    size = len(diagonal)
    tiny = _EPS * _EPS * (np.abs(diagonal).max() + np.abs(upper).max(initial=0.0))
    a = np.where(np.abs(diagonal) < tiny, tiny, diagonal)
    d, ratio = a * a, np.append(upper / a[:-1], 0.0)
    vectors: list[np.ndarray] = []
    for k, value in enumerate(squares):
        nudge = _EPS * _EPS * value  # in place of a pivot of exactly zero
        down, up, remainder = np.zeros(size), np.zeros(size), np.full(size, value)
        s = -value
        for i in range(size):
            remainder[i] += s
            if i < size - 1:
                s = s if d[i] + s else s + nudge
                pivot = (d[i] + s) or nudge
                down[i] = d[i] * ratio[i] / pivot
                s = down[i] * ratio[i] * s - value
        p = d[-1] - value
        for i in range(size - 1, -1, -1):
            remainder[i] += p
            if i:
                squared = d[i - 1] * ratio[i - 1] ** 2
                p = p if squared + p else p + nudge
                share = d[i - 1] / ((squared + p) or nudge)
                up[i - 1] = ratio[i - 1] * share
                p = p * share - value
        near = [vectors[j] for j in range(k) if squares[j] - value <= 1e-3 * squares[j]]
        best, best_left = None, -1.0
        for twist in np.argsort(np.abs(remainder), kind="stable"):
            z = np.zeros(size)
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, size - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                for other in near:
                    z = z - (z @ other) * other
            left = np.linalg.norm(z)
            if left > best_left:
                best, best_left = z / (left or 1.0), left
            if left > 0.1:
                break
        for other in near:  # what was left may be small, so that rounding counts
            best = best - (best @ other) * other
        vectors.append(best / np.linalg.norm(best))
    return np.array(vectors).T


# --- the fitted model and its use ------------------------------------------------------------------------

@dataclass
class Whitening:
    """``n`` distinct vectors with exact ``sums``; ``directions`` (columns) by falling ``variances``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        mean = np.array([float(s) for s in self.sums]) / self.n
        return (rows - mean) @ self.directions / np.sqrt(self.variances)

    def deviation(self, rows: np.ndarray) -> list[int | None]:
        """Exact sum of ``(n * x - sums)^2`` for each row; None where it exceeds 64 bits."""
        widest = self.n * max(abs(int(rows.min(initial=0))), abs(int(rows.max(initial=0)))) + max(map(abs, self.sums))
        exact = rows if widest * widest * rows.shape[1] <= _LONG_MAX else rows.astype(object)
        apart = exact * self.n - self.sums.astype(exact.dtype)
        return [int(v) if v <= _LONG_MAX else None for v in (apart * apart).sum(axis=1)]


def whole_number_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int = SCALE) -> DataFrame:
    """``id, x``: usable vectors with each entry as ``floor(scale * entry)``."""
    def finite(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))

    doubles = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    good = doubles.filter(F.col("v").isNotNull() & F.forall("v", finite) & (F.size("v") > 0))
    length = good.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return good.filter(F.size("v") == (length.length if length else 0)).select(
        "id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))


def fit(distinct_vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of a table whose one column holds whole-number vectors; None if they don't vary."""
    triangle = triangle_of_table(distinct_vectors)
    if triangle is None or not np.abs(triangle.r).any():
        return None
    diagonal, upper, reflections = bidiagonal(triangle.r)
    top, directions = leading_right_vectors(diagonal, upper, components)
    for k in range(len(reflections) - 1, -1, -1):
        w = reflections[k]
        directions[k + 1:] -= 2 * np.outer(w, w @ directions[k + 1:])
    return Whitening(triangle.n, triangle.sums, directions, top / triangle.n, top / np.square(triangle.r).sum())


def identity_error(distinct_vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of (covariance of the whitened vectors - identity), measured over the table."""
    k = len(model.variances)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            z = model.whitened(_matrix(batch.column(0)))
            z = np.hstack([z, np.ones((len(z), 1))])
            total += z.T @ z
        at = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["entry", "value"])

    sums = distinct_vectors.mapInArrow(moments, "entry bigint, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    total = np.zeros((k + 1) ** 2)
    for row in sums.collect():
        total[row.entry] = row.value
    total = total.reshape(k + 1, k + 1) / model.n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max())


def whiten(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per usable vector and component: the id, ``component`` (from 1, by falling variance), ``n``
    distinct vectors, exact ``deviation`` from their mean in units of 1/n, the ``whitened`` value, the share of
    all variance that the component has (``explained``), and ``identity_error``, how far the whitened
    vectors are from being uncorrelated with variance one."""
    rows = whole_number_vectors(table, id_column, vector_column, scale)
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (f"`{id_column}` {id_type}, component int, n bigint, deviation bigint, whitened double, "
              "explained double, identity_error double")
    fit_list = materialize(rows.select("x").distinct())
    model = fit(fit_list, components)
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    k, error = len(model.variances), identity_error(fit_list, model)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k)))
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, model.n)),
                pa.array([v for v in model.deviation(x) for _ in range(k)], pa.int64()),
                pa.array(model.whitened(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(x) * k, error))],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(results, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

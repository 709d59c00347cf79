"""Whitens vectors by an eigendecomposition that is updated vector by vector.

Each task keeps the eigenvalues and eigenvectors of the vectors it has seen. A further
vector changes their scatter by one centred rank-one term, so the new eigenvalues are
the roots of a secular equation between the old ones. The spectra of tasks are combined
by such updates too, a few at a time, until one is left. A pass over all vectors then
measures their covariance in this basis and turns it into the exact eigenvectors.

Nothing that reaches the driver is larger than the square of a vector's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import stored

COMPONENTS = 32
#: Summaries that one task combines.
FAN_IN = 32
#: Share of the largest eigenvalue below which a direction counts as one without spread.
FLAT = 1e-12

_EPS = np.finfo(float).eps
_SPECTRUM = "part long, n long, sums array<long>, eigenvalues array<double>, basis array<double>"
_MATRIX = "part long, cells array<double>"


def on_grid(vector: Column | str, steps: int, shift: int = 0) -> Column:
    """A vector's entries as whole ``steps`` of 1 / steps, rounded down, plus ``shift``; null for what isn't finite."""
    def step(entry: Column) -> Column:
        value = entry.cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), F.floor(value * steps).cast("long") + shift)

    return F.transform(vector, step)


# --- rank-one updates -----------------------------------------------------------------

def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``pole - root`` for each root (row) of 1 + sum(weights / (poles - x)) = 0 and each pole (column).

    Poles rise and weights are positive, so one root lies above each pole. It is measured
    from its nearer pole, which keeps small differences exact.
    """
    k = np.arange(len(poles))
    gaps = np.append(np.diff(poles), weights.sum())
    away = poles[None, :] - poles[:, None]
    near_upper = (1 + (weights / (away - gaps[:, None] / 2)).sum(1) < 0) & (k < len(k) - 1)
    away = np.where(near_upper[:, None], away - gaps[:, None], away)
    low = np.where(near_upper, -gaps / 2, 0.0)
    high = np.where(near_upper, 0.0, np.where(k < len(k) - 1, gaps / 2, gaps))
    x = (low + high) / 2
    below = k[None, :] <= k[:, None]
    for _ in range(60):
        distance = away - x[:, None]
        terms = weights / distance
        slopes = terms / distance
        value = 1 + terms.sum(1)
        found = np.abs(value) <= len(k) * _EPS * (1 + np.abs(terms).sum(1))
        if found.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        lower, upper = distance[k, k], distance[k, np.minimum(k + 1, len(k) - 1)]
        upper = np.where(k < len(k) - 1, upper, lower + 2 * gaps)
        rise_low = (slopes * below).sum(1)
        rise_high = slopes.sum(1) - rise_low
        # one pole on either side with the value and slopes found here; its root is the next guess
        a = (lower + upper) * value - lower * upper * (rise_low + rise_high)
        b = lower * upper * value
        c = value - lower * rise_low - upper * rise_high
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            move = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        guess = np.where((x + move > low) & (x + move < high), x + move, (low + high) / 2)
        x = np.where(found, x, guess)
    return away - x[:, None]


def add_outer_product(values: np.ndarray, basis: np.ndarray, vector: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``weight`` times ``vector``'s outer product."""
    part = basis.T @ vector * np.sqrt(weight)
    total = part @ part
    if not total > 0:
        return values, basis
    close = 8 * _EPS * (values[-1] + total)
    # deflation: of equal eigenvalues one takes the whole part of the vector, the others stay
    if len(values) > 1 and (np.diff(values) <= close).any():
        basis = basis.copy()
        for k in np.flatnonzero(np.diff(values) <= close):
            size = np.hypot(part[k], part[k + 1])
            if size > 0:
                cos, sin = part[k + 1] / size, part[k] / size
                basis[:, k], basis[:, k + 1] = cos * basis[:, k] - sin * basis[:, k + 1], sin * basis[:, k] + cos * basis[:, k + 1]
                part[k], part[k + 1] = 0.0, size
    moved = np.flatnonzero(np.abs(part) * np.sqrt(total) > close)
    if not len(moved):
        return values, basis
    poles, own = values[moved], part[moved]
    distance = secular_roots(poles, own**2)
    roots = poles[np.abs(distance).argmin(1)] - distance[np.arange(len(moved)), np.abs(distance).argmin(1)]
    # the vector for which these roots are exact, so that the new eigenvectors are orthogonal
    between = poles[:, None] - poles[None, :]
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs((-distance / between).prod(0))) * np.sign(own)
    turn = exact / distance
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values, basis = values.copy(), basis.copy()
    values[moved], basis[:, moved] = roots, basis[:, moved] @ turn.T
    order = values.argsort(kind="stable")
    return values[order], basis[:, order]


class Spectrum(NamedTuple):
    """Number and sums of some vectors, and the eigendecomposition of their scatter about their mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray, copies: int = 1) -> Spectrum:
        """With ``copies`` of one more vector of whole numbers."""
        values, basis = self.values, self.basis
        if self.n:
            offset = (self.n * vector - self.sums) / self.n
            values, basis = add_outer_product(values, basis, offset, self.n * copies / (self.n + copies))
        return Spectrum(self.n + copies, self.sums + copies * vector, values, basis)

    def join(self, other: Spectrum) -> Spectrum:
        """With the vectors of another spectrum."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        values, basis = self.values, self.basis
        for value, direction in zip(other.values, other.basis.T, strict=True):
            if value > 0:
                values, basis = add_outer_product(values, basis, direction, value)
        # means are compared from a whole number near both, where differences are exact
        centre = self.sums // self.n
        offset = (other.sums - other.n * centre) / other.n - (self.sums - self.n * centre) / self.n
        values, basis = add_outer_product(values, basis, offset, self.n * other.n / n)
        return Spectrum(n, self.sums + other.sums, values, basis)


# --- passes over the vectors -------------------------------------------------------------

def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _combined(parts: DataFrame, schema: str, join: Callable[[pa.Table], list], step: str) -> list | None:
    """All summaries in ``parts`` joined into one, ``FAN_IN`` by ``FAN_IN``; its values, or None without any."""
    def merge(table: pa.Table) -> pa.Table:
        values = [table.column("part")[0].as_py() // FAN_IN, *join(table)]
        return pa.table([pa.array([v], t) for v, t in zip(values, table.schema.types, strict=True)], names=table.schema.names)

    parts = stored(parts, step)
    while parts.count() > 1:
        parts = stored(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merge, schema), step)
    row = parts.first()
    return None if row is None else list(row)[1:]


def _spectrum(rows: DataFrame, size: int) -> Spectrum | None:
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Spectrum.empty(size)
        for batch in batches:
            if batch.num_rows:
                for vector, copies in zip(*np.unique(_matrix(batch), axis=0, return_counts=True), strict=True):
                    seen = seen.add(vector, int(copies))
        if seen.n:
            columns = [TaskContext.get().partitionId(), seen.n, seen.sums.tolist(), seen.values.tolist(), seen.basis.ravel().tolist()]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["part", "n", "sums", "eigenvalues", "basis"])

    def read(n: int, sums: list, values: list, basis: list) -> Spectrum:
        return Spectrum(n, np.array(sums, np.int64), np.array(values), np.array(basis).reshape(size, size))

    def join(table: pa.Table) -> list:
        total = Spectrum.empty(size)
        for row in table.drop_columns("part").to_pylist():
            total = total.join(read(*row.values()))
        return [total.n, total.sums.tolist(), total.values.tolist(), total.basis.ravel().tolist()]

    found = _combined(rows.mapInArrow(update, _SPECTRUM), _SPECTRUM, join, "spectra")
    return None if found is None else read(*found)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``n`` times the vectors less ``sums``: as whole numbers, and divided by ``n``."""
    centre = sums // n
    exact = n * (x - centre) - (sums - n * centre)
    return exact, exact / n


def _covariance(rows: DataFrame, n: int, sums: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """Covariance of all vectors along the columns of ``ways``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ways.shape[1], ways.shape[1]))
        for batch in batches:
            if batch.num_rows:
                along = _centred(_matrix(batch), n, sums)[1] @ ways
                total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([total.ravel().tolist()])], names=["part", "cells"])

    def join(table: pa.Table) -> list:
        return [np.sum(table.column("cells").to_pylist(), axis=0).tolist()]

    (cells,) = _combined(rows.mapInArrow(measure, _MATRIX), _MATRIX, join, "covariance")
    return np.array(cells).reshape(ways.shape[1], -1) / n


def whiten(vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Vectors along their main directions, with unit spread in each.

    ``vector`` is an array of whole numbers (see :func:`on_grid`), so that sums are exact
    and a large common offset costs no digits. Rows whose vector is null, empty or holds a
    null are left out, and so are those of another length than most (of equally frequent
    lengths the longest counts). Repeated rows count as often as they occur.

    Returns ``vec_id``; ``n``, the vectors counted; ``deviation``, the sum of the squares of
    n times the vector less all vectors' sum (null beyond 64 bits); ``whitened``, one value
    per component by falling spread; ``explained``, each component's share of the whole
    spread; ``identity_error``, how far the covariance of all whitened vectors is from the
    identity. Directions without spread are no components; equal vectors have none.
    """
    whole = F.col(vector).cast("array<long>")
    usable = F.coalesce(F.size(whole) > 0, F.lit(False)) & ~F.exists(whole, lambda x: x.isNull())
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("vector")).where(usable)
    lengths = rows.groupBy(F.size("vector").alias("size")).count().agg(F.max_by("size", F.struct("count", "size"))).first()[0] or 0
    rows = rows.where(F.size("vector") == lengths)
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    spectrum = _spectrum(rows, lengths) if lengths else None
    if spectrum is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums = spectrum.n, spectrum.sums
    basis = np.linalg.qr(spectrum.basis)[0]
    values, turn = np.linalg.eigh(_covariance(rows, n, sums, basis))
    order = [k for k in values.argsort()[::-1] if values[k] > FLAT * values[-1]][:components]
    ways = basis @ turn[:, order] / np.sqrt(values[order])
    explained = (values[order] / values.sum()).tolist()
    error = float(np.abs(_covariance(rows, n, sums, ways) - np.eye(len(order))).max()) if order else 0.0

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            exact, centred = _centred(_matrix(batch), n, sums)
            fits = (exact.astype(float) ** 2).sum(1) < 2.0**63
            along = centred @ ways
            offsets = pa.array(np.arange(batch.num_rows + 1) * len(order), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(np.full(batch.num_rows, n)), pa.array((exact**2).sum(1), mask=~fits),
                pa.ListArray.from_arrays(offsets, pa.array(along.ravel())), pa.array([explained] * batch.num_rows, pa.list_(pa.float64())),
                pa.array(np.full(batch.num_rows, error))], names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)

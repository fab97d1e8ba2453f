"""Whitening of embeddings: the leading principal components, each scaled to
variance one.

Spark sums the covariance; only that one matrix, as wide as a vector is long,
reaches the calling process. Its leading eigenvalues are found by slicing the
spectrum: the signs of the pivots in the LDL' factors of (covariance - shift) say
how many eigenvalues lie above the shift. Such counts isolate one eigenvalue
after the other, Rayleigh quotient iteration then closes in on it, and a last pair
of counts certifies which one it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are held as whole numbers floor(SCALE * entry) + OFFSET, whose sums are exact.
SCALE, OFFSET = 1024, 100_000
#: An entry this large or larger counts as not finite: it leaves no room for exact sums.
LARGEST = 2.0**40

_WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


# --------------------------------------------------------------------------- spectrum


class SlicedSpectrum:
    """Eigenvalues of a symmetric matrix, counted from the largest.

    Reflections first bring the matrix to tridiagonal form. That keeps the number of
    eigenvalues above any shift, and makes a count take one pass over the diagonal.
    """

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.norm = float(np.abs(matrix).sum(axis=1).max())
        work, size = matrix.copy(), len(matrix)
        for k in range(size - 2):
            mirror = work[k + 1 :, k].copy()
            mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
            length = np.linalg.norm(mirror)
            if length == 0:
                continue
            mirror /= length
            work[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ work[k + 1 :, k:])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ mirror, mirror)
        self.diagonal = np.diag(work).tolist()
        self.beside = [0.0, *(np.diag(work, 1) ** 2).tolist()]

    def above(self, shift: float) -> int:
        """How many eigenvalues lie above ``shift``: the positive pivots."""
        tiny = self.norm * 1e-30 or 1e-300
        pivot, count = 1.0, 0
        for here, square in zip(self.diagonal, self.beside):
            pivot = here - shift - square / pivot
            if abs(pivot) < tiny:
                pivot = -tiny
            count += pivot > 0
        return count

    def isolate(self, number: int) -> tuple[float, float]:
        """Bounds between which eigenvalue ``number`` lies: alone, or with others that
        equal it to rounding."""
        low, high = -self.norm * 1.001, self.norm * 1.001
        n_low, n_high = len(self.matrix), 0
        while (n_low, n_high) != (number, number - 1) and high - low > 4e-16 * self.norm:
            middle = (low + high) / 2
            n = self.above(middle)
            if n >= number:
                low, n_low = middle, n
            else:
                high, n_high = middle, n
        return low, high

    def leading(self, count: int, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.
        Those that are zero to rounding are left out."""
        size, rounding = len(self.matrix), 5e-16 * len(self.matrix) * self.norm
        slack = 100 * rounding
        values, found = [], np.zeros((size, 0))
        rng = np.random.default_rng(3)
        for number in range(1, min(count, size) + 1):
            low, high = self.isolate(number)
            if high <= slack:
                break
            vector = rng.normal(size=size)
            shift = (low + high) / 2
            for _ in range(rounds):
                # Rounding may make the shifted matrix singular; then any near shift serves.
                try:
                    vector = np.linalg.solve(self.matrix - shift * np.eye(size), vector)
                except np.linalg.LinAlgError:
                    vector = np.linalg.solve(self.matrix - (shift + 1e-15 * self.norm) * np.eye(size), vector)
                for _ in range(2):  # twice is enough for vectors at right angles
                    vector -= found @ (found.T @ vector)
                    vector /= np.linalg.norm(vector)
                value = float(vector @ self.matrix @ vector)
                if np.linalg.norm(self.matrix @ vector - value * vector) <= rounding and low - slack <= value <= high + slack:
                    break
                if low < value < high:
                    shift = value
                else:  # drawn to another eigenvalue: halve the bounds and start from there
                    middle = (low + high) / 2
                    low, high = (middle, high) if self.above(middle) >= number else (low, middle)
                    shift = (low + high) / 2
            if not self.above(value + slack) < number <= self.above(value - slack):
                raise ArithmeticError(f"eigenvalue {number} could not be certified")
            if value <= slack:
                break
            values.append(value)
            found = np.column_stack([found, vector])
        return np.array(values), found


# --------------------------------------------------------------------------- vectors


def _whole_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Length of each vector (0: takes no part), which rows take part, and the
    entries of those that do, as whole numbers one after the other."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    fine = np.abs(entries) < LARGEST  # null entries arrive as NaN, which compares as false
    ends = np.cumsum(lengths)
    wrong = np.concatenate([[0], np.cumsum(~fine)])
    taken = (lengths > 0) & (wrong[ends] == wrong[ends - lengths])
    kept = entries[np.repeat(taken, lengths)]
    return np.where(taken, lengths, 0), taken, np.floor(SCALE * kept).astype(np.int64) + OFFSET


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a vector of ``width`` entries that takes part, and these vectors."""
    lengths, taken, numbers = _whole_numbers(column)
    numbers = numbers[np.repeat(lengths[taken] == width, lengths[taken])]
    return np.flatnonzero(lengths == width), numbers.reshape(-1, width)


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray] | None:
    """Number of vectors of the commonest length (the longer one, if two are as common),
    and their sum in each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths, taken, numbers = _whole_numbers(batch.column(0))
            for width in np.unique(lengths[taken]):
                own = numbers[np.repeat(lengths[taken] == width, lengths[taken])].reshape(-1, width)
                held[width] = held.get(width, 0) + np.concatenate([[len(own)], own.sum(axis=0)])
        for width, sums in held.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width + 1, width)), pa.array(np.arange(width + 1)), pa.array(sums)], names=["width", "place", "total"])

    places = vectors.select("vector").mapInArrow(add, "width bigint, place bigint, total bigint").groupBy("width", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    by_width = places.groupBy("width").agg(F.max(F.when(F.col("place") == 0, F.col("total"))).alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("sums"))
    first = by_width.orderBy(F.desc("n"), F.desc("width")).first()
    return first and (int(first["n"]), np.array([int(s["total"]) for s in first["sums"][1:]], dtype=object))


def _products(vectors: DataFrame, width: int, moved) -> np.ndarray:
    """Sum of the outer products of ``moved(vectors)`` with themselves. Each task sums
    its own rows first, so what is shuffled doesn't depend on their number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = moved(_matrix(batch.column(0), width)[1])
            total = total + rows.T @ rows
        if np.ndim(total):
            i, j = np.tril_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])

    cells = vectors.select("vector").mapInArrow(add, "i bigint, j bigint, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    i, j, total = (cells.column(c).to_numpy() for c in ("i", "j", "total"))
    out = np.zeros((i.max() + 1, i.max() + 1))
    out[i, j] = out[j, i] = total
    return out


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over the dimensions of (n * entry - sum)^2, exact; null beyond 64 bits."""
    centre = sums // n
    near, rest = rows - centre.astype(np.int64), sums - n * centre
    reach = (int(np.abs(near).max(initial=0)) + 1) * n
    if rows.shape[1] * reach**2 < 2**63:
        return pa.array(((n * near - rest.astype(np.int64)) ** 2).sum(axis=1))
    exact = ((n * near.astype(object) - rest) ** 2).sum(axis=1)
    return pa.array([int(d) if d < 2**63 else None for d in exact], pa.int64())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """Each vector along the leading ``components`` of all vectors, with variance one.

    Returns one row per vector and component: vec_id, component (from 1, by falling
    variance), n (vectors that take part), deviation (squared distance from the mean
    times n squared, in whole numbers; null beyond 64 bits), whitened, explained (the
    component's share of all variance) and identity_error (the largest difference
    between the covariance of ``whitened``, measured over all rows, and the identity).

    Null vectors, and those with null, infinite or undefined entries or ones from 2^40
    on, take no part, nor do vectors of another length than most. Zero vectors and
    repeated rows count like any others. A component without variance is left out: a
    table of one vector, or of equal ones, gives no rows, like an empty one. Other columns
    aren't read.
    """
    rows = vectors.select(F.col(vector_col).alias("vector"), F.col(id_col).cast("bigint").alias("vec_id"))
    summed = _sums(rows)
    if summed is None:
        return vectors.sparkSession.createDataFrame([], _WHITENED)
    n, sums = summed
    width, centre = len(sums), (sums // n).astype(np.int64)
    rest = np.array([float(s - n * int(c)) / n for s, c in zip(sums, centre)])
    covariance = _products(rows, width, lambda x: (x - centre).astype(np.float64)) / n - np.outer(rest, rest)
    values, axes = SlicedSpectrum(covariance).leading(components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], _WHITENED)
    explained, scaled = values / np.trace(covariance), axes / np.sqrt(values)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ scaled

    error = float(np.abs(_products(rows, width, project) / n - np.eye(len(values))).max())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            taken, numbers = _matrix(batch.column(0), width)
            each = pa.array(np.repeat(np.arange(len(taken)), k))
            total = len(each)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1).take(pa.array(taken)).take(each),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(taken))),
                    pa.array(np.full(total, n)),
                    _deviations(numbers, n, sums).take(each),
                    pa.array(project(numbers).ravel()),
                    pa.array(np.tile(explained, len(taken))),
                    pa.array(np.full(total, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(write, _WHITENED)

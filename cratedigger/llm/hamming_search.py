"""Nearest neighbours by binary codes in a multi-index hash table.

A rotation, learned from a sample so that the signs of the rotated components
keep as much of a vector as they can, gives each vector a 64-bit code. A code is
cut into 8 bytes, and a block of rows has one table for each. Codes within a
Hamming radius r of a query's differ from it by at most r // 8 bits in at least
one byte, so probing the near values in each table finds them all. The original
vectors then rank what was found.

Rows and queries meet in blocks: each pair of a block of rows with a block of
queries is one row of work, and gives the nearest few of each query there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the rotation is fitted to, at most.
SAMPLE_ROWS = 20_000
#: Share of the sample's true nearest neighbours that the fitted radius must reach.
REACH = 0.97
BLOCK_ROWS, BLOCK_QUERIES = 8_192, 512
BITS, BYTES = 64, 8

_NEAR = np.argsort(np.bitwise_count(np.arange(256, dtype=np.uint8)), kind="stable").astype(np.uint8)
_WITHIN = np.cumsum(np.bincount(np.bitwise_count(np.arange(256, dtype=np.uint8)), minlength=9))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, all components finite."""
    number = vector.cast("array<double>")
    bad = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(number, lambda x: x != 0), F.lit(False))


class BinaryCodes:
    """The learned rotation, and the radius that reaches most true neighbours."""

    def __init__(self, sample: np.ndarray, k: int, rounds: int = 30):
        rng = np.random.default_rng(5)
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        _, _, axes = np.linalg.svd(centred.T @ centred)
        axes = axes[:BITS].T
        if axes.shape[1] < BITS:  # short vectors: further bits look along random directions
            axes = np.concatenate([axes, rng.normal(size=(len(axes), BITS - axes.shape[1]))], axis=1)
        flat = centred @ axes
        turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        self.axes = axes @ turn
        probes = sample[: min(200, len(sample))]
        gaps = (sample**2).sum(axis=1) - 2 * probes @ sample.T
        np.fill_diagonal(gaps, np.inf)
        nearest = np.argsort(gaps, axis=1)[:, :k]
        codes = self.encode(sample)
        apart = np.bitwise_count(codes[: len(probes), None] ^ codes[nearest])
        self.radius = int(np.quantile(apart, REACH, method="higher"))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors - self.mean) @ self.axes > 0
        return np.packbits(signs, axis=1, bitorder="little").view(np.uint64)[:, 0]


class MultiIndex:
    """One table for each byte of the codes: rows in order of that byte."""

    def __init__(self, codes: np.ndarray):
        self.codes, parts = codes, codes.view(np.uint8).reshape(-1, BYTES)
        self.order = [np.argsort(parts[:, b], kind="stable") for b in range(BYTES)]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(parts[:, b], minlength=256))]) for b in range(BYTES)]

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), dtype=bool)
        values = _NEAR[: _WITHIN[min(radius // BYTES, 8)]]
        for b, own in enumerate(np.array([code]).view(np.uint8)):
            near = own ^ values
            starts, sizes = self.starts[b][near], self.starts[b][near.astype(np.int64) + 1] - self.starts[b][near]
            ends = np.cumsum(sizes)
            found[self.order[b][np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code) <= radius]


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors packed into rows of up to ``rows`` ids and a matrix of doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(table: pa.Table) -> pa.RecordBatch:
            ids = table.column("id").to_numpy().astype("<i8")
            flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("<f8")
            return pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([flat.tobytes()])], names=[f"{name}_ids", f"{name}_vectors"])

        held, n = [], 0
        for batch in batches:
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                if n + part.num_rows > rows:
                    yield pack(pa.Table.from_batches(held))
                    held, n = [], 0
                held.append(part)
                n += part.num_rows
        if n:
            yield pack(pa.Table.from_batches(held))

    return vectors.mapInArrow(run, f"{name}_ids binary, {name}_vectors binary")


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each query, among all rows but its own.

    Returns query_id, rank (from 1), vec_id and score (Euclidean distance in double
    precision), nearest first and ties to the smaller id. A query whose radius
    holds fewer than ``k`` rows of a block looks further there, until it has them
    or the block is at an end, so every query gets ``k`` rows if there are as
    many. Rows without an id, and vectors that are null, zero, not finite or of
    another length than most, take no part. Other columns aren't read.
    """
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id bigint, vec_id bigint, score double"
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = length["n"]
    rows = rows.where(F.size("vector") == width)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    codes = BinaryCodes(sample.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width), k)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index = None, None
        for pair in (row for batch in batches for row in batch.to_pylist()):
            ids, asked = np.frombuffer(pair["row_ids"], "<i8"), np.frombuffer(pair["query_ids"], "<i8")
            matrix = np.frombuffer(pair["row_vectors"], "<f8").reshape(-1, width)
            queries = np.frombuffer(pair["query_vectors"], "<f8").reshape(-1, width)
            if last != pair["row_ids"]:
                last, index = pair["row_ids"], MultiIndex(codes.encode(matrix))
            out = []
            for query_id, query, code in zip(asked, queries, codes.encode(queries)):
                radius = codes.radius
                found = index.within(code, radius)
                while (ids[found] != query_id).sum() < k and radius < BITS:
                    radius = min(radius + BYTES, BITS)
                    found = index.within(code, radius)
                found = found[ids[found] != query_id]
                gaps = np.sqrt(((matrix[found] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[found], gaps))[:k]
                out.append((np.full(len(best), query_id), ids[found][best], gaps[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    pairs = _blocks(rows, BLOCK_ROWS, "row").crossJoin(_blocks(rows.where("asks").repartition("id"), BLOCK_QUERIES, "query"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = pairs.mapInArrow(search, schema).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Exact search for the items that fit each user best, by the product of their factors.

Items with similar factors share a block. As no factor is negative, a user's product with
the greatest value of each factor in a block is a bound for all items there. Each
user first meets the few blocks with the greatest bounds, and then only those whose bound
is no less than the k-th best score found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedigger.sources.storage import cut_lineage

#: Items in a block; more where there would be over ``MOST_BLOCKS`` blocks, so that their
#: bounds, which every task gets, stay small.
BLOCK_ITEMS, MOST_BLOCKS = 1_024, 10_000
#: Users that meet a block in one task.
GROUP_USERS = 10_000
#: How many items for each one asked the first blocks hold, at least.
FIRST_ITEMS = 20


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def in_blocks(items: DataFrame) -> DataFrame:
    """Items (i, kind) with their ``block``: the strongest factor and the length of the vector
    to within a factor of 1.4 make a shelf, which a hash cuts into blocks."""
    length = F.sqrt(F.aggregate("kind", F.lit(0.0), lambda t, x: t + x.cast("double") * x))
    shelved = items.select(
        "i", "kind", F.array_position("kind", F.array_max("kind")).alias("strongest"), F.coalesce(F.floor(2 * F.log2(length)), F.lit(-1000)).alias("band")
    )
    sizes = shelved.groupBy("strongest", "band").count()  # at most a few hundred for each factor
    n_items = items.count()
    parts = F.ceil(F.col("count") / max(BLOCK_ITEMS, -(-n_items // MOST_BLOCKS)))
    part = F.pmod(F.xxhash64("i"), parts)
    return shelved.join(F.broadcast(sizes), ["strongest", "band"]).select("i", "kind", F.xxhash64("strongest", "band", part).alias("block"))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("u").orderBy(F.desc("score"), "i")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """The ``k`` items of greatest product for each user, among all that they haven't seen.

    ``users`` has u and taste_of, ``items`` has i and kind (arrays of the same length, none of
    their values negative), ``seen`` has u and i. Returns u, i, score and rank (from 1),
    ties by the smaller i. A user who has seen all but a few items gets these few.
    """
    items = cut_lineage(in_blocks(items))
    first = items.select("kind").first()
    if first is None:
        return users.sparkSession.createDataFrame([], "u int, i int, score float, rank int")
    width = len(first["kind"])
    tops = items.groupBy("block").agg(F.array(*[F.max(F.col("kind")[d]) for d in range(width)]).alias("top"), F.count(F.lit(1)).alias("n")).orderBy("block").toArrow()
    names, sizes, bounds = tops.column("block").to_numpy(), tops.column("n").to_numpy(), _matrix(tops.column("top"), width)
    hidden = cut_lineage(seen.join(items.select("i", "block"), "i").groupBy("u", "block").agg(F.collect_list("i").alias("hidden")))
    groups = max(1, -(-users.count() // GROUP_USERS))

    def visits(batches: Iterator[pa.RecordBatch], later: bool) -> Iterator[pa.RecordBatch]:
        """The blocks that each user meets first, or later with a score to beat."""
        for batch in (whole.slice(at, 512) for whole in batches for at in range(0, whole.num_rows, 512)):
            bound = _matrix(batch.column("taste_of"), width) @ bounds.T
            order = np.argsort(-bound, axis=1, kind="stable")
            chosen = np.zeros(bound.shape, dtype=bool)
            np.put_along_axis(chosen, order, np.cumsum(sizes[order], axis=1) - sizes[order] < FIRST_ITEMS * k, axis=1)
            if later:
                floor = batch.column("floor").to_numpy().astype(np.float64)
                chosen = ~chosen & (bound * (1 + 1e-6) >= floor[:, None])  # scores are rounded to floats
            who, where = np.nonzero(chosen)
            met = batch.select(["u", "taste_of", "floor"]).take(pa.array(who))
            yield pa.RecordBatch.from_arrays([*met.columns, pa.array(names[where])], names=["u", "taste_of", "floor", "block"])

    def score(asking: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("i")
        ids, kinds, found = block.column("i").to_numpy(), _matrix(block.column("kind"), width), []
        for part in (asking.slice(at, 512) for at in range(0, asking.num_rows if len(ids) else 0, 512)):
            products = (_matrix(part.column("taste_of"), width) @ kinds.T).astype(np.float32)
            for row, skip in enumerate(part.column("hidden").to_pylist()):
                if skip:
                    products[row, np.searchsorted(ids, skip)] = -1
            best = np.argsort(-products, axis=1, kind="stable")[:, :k]
            values = np.take_along_axis(products, best, axis=1)
            who, at = np.nonzero(values >= part.column("floor").to_numpy()[:, None])
            found.append((part.column("u").to_numpy()[who], ids[best[who, at]], values[who, at]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], t) for t in ("i4", "i4", "f4")]
        return pa.table(dict(zip(("u", "i", "score"), columns)))

    def meet(asking: DataFrame, later: bool) -> DataFrame:
        pairs = asking.mapInArrow(lambda batches: visits(batches, later), "u int, taste_of array<float>, floor float, block bigint")
        pairs = pairs.join(hidden, ["u", "block"], "left").withColumn("part", F.pmod(F.xxhash64("u"), F.lit(groups)))
        copies = items.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("part", F.col("part").cast("bigint"))
        return pairs.groupBy("block", "part").cogroup(copies.groupBy("block", "part")).applyInArrow(score, "u int, i int, score float")

    near = cut_lineage(_best(meet(users.withColumn("floor", F.lit(0.0).cast("float")), False), k))
    floors = near.where(F.col("rank") == k).select("u", F.col("score").alias("floor"))
    rest = meet(users.join(floors, "u", "left").fillna({"floor": 0.0}), True)
    return _best(near.drop("rank").unionByName(rest), k)

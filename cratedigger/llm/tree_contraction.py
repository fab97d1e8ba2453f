"""Totals over every subtree of a forest, by contracting it in join rounds.

Each round rakes all leaves into their parents and compresses chains: a node with a
single child is taken out, and the child hangs from the node above it. A chain of
any length is therefore halved again and again instead of being walked, and no step
gathers the children of a node in one place. When nothing is left, the nodes taken
out of chains come back in reverse order, each with the total of the child that
replaced it plus what it held itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.sources.storage import new_run_dir

#: What a round made of a node.
RAKED, SPLICED, LEFT = 0, 1, 2


def _bit(depth: str, place: int) -> Column:
    return F.col(depth).bitwiseAND(1 << place) != 0


def _contract(state: DataFrame, values: Sequence[str], place: int) -> DataFrame:
    """One round. ``kids`` counts the children a node has; ``<value>`` is what a node
    holds, and ``above_<value>`` what was taken out between it and its parent.

    Of two neighbours in a chain at most one is taken out: the upper one, if bit
    ``place`` of its depth is 0 and that of the lower one is 1."""
    leaf = F.col("kids") == 0
    sums = [F.sum(F.when(leaf, F.col(v) + F.col(f"above_{v}")).otherwise(0)).alias(f"raked_{v}") for v in values]
    kid = F.struct("depth", "node", *[f"above_{v}" for v in values])
    from_kids = state.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        *sums, F.count(F.when(~leaf, 1)).alias("kids"), F.max(F.when(~leaf, kid)).alias("kid")
    )
    inner = state.where(~leaf).drop("kids").join(from_kids, "node").withColumns({v: F.col(v) + F.col(f"raked_{v}") for v in values})
    chained = F.col("parent").isNotNull() & (F.col("kids") == 1) & ~_bit("depth", place) & _bit("kid.depth", place)
    inner = inner.withColumn("fate", F.when(chained, SPLICED).otherwise(LEFT)).drop(*[f"raked_{v}" for v in values])
    return inner.unionByName(state.where(leaf).withColumn("fate", F.lit(RAKED)), allowMissingColumns=True)


def _remaining(done: DataFrame, values: Sequence[str]) -> DataFrame:
    """What a round left, with the children of spliced nodes hung from the parents of these."""
    moved = done.where(F.col("fate") == SPLICED).select(
        F.col("kid.node").alias("node"),
        F.col("parent").alias("new_parent"),
        *[(F.col(f"kid.above_{v}") + F.col(v) + F.col(f"above_{v}")).alias(f"new_{v}") for v in values],
    )
    left = done.where(F.col("fate") == LEFT).drop("fate", "kid").join(moved, "node", "left")
    return left.withColumns(
        {"parent": F.coalesce("new_parent", "parent")} | {f"above_{v}": F.coalesce(f"new_{v}", f"above_{v}") for v in values}
    ).drop("new_parent", *[f"new_{v}" for v in values])


def subtree_totals(spark: SparkSession, tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` with the sum of each of ``values`` over its subtree, itself included.

    ``tree`` holds each node once: node and parent (null at a root) of any type that
    compares, depth (greater than the parent's), kids (number of children) and the
    values as bigints. An empty tree gives no rows. Rounds are written to the shared
    scratch folder, so a lost executor sends the work back by one round at most.
    """
    folder, rounds = new_run_dir(spark, "tree"), []
    state = tree.select("node", "parent", "depth", "kids", *values, *[F.lit(0).cast("bigint").alias(f"above_{v}") for v in values])
    deepest = tree.agg(F.max("depth")).first()[0] or 0
    while not rounds or rounds[-1][1].get(LEFT):
        path = f"{folder}/round-{len(rounds)}"
        _contract(state, values, len(rounds) % max(1, int(deepest).bit_length())).write.parquet(path)
        done = spark.read.parquet(path)
        rounds.append((done, dict(done.groupBy("fate").count().collect())))
        state = _remaining(done, values)

    known = None
    for number, (done, fates) in reversed(list(enumerate(rounds))):
        if fates.get(SPLICED):
            below = known.select(F.col("node").alias("kid_node"), *[F.col(v).alias(f"kid_{v}") for v in values])
            back = done.where(F.col("fate") == SPLICED).join(below, F.col("kid.node") == F.col("kid_node")).select(
                "node", *[(F.col(v) + F.col(f"kid.above_{v}") + F.col(f"kid_{v}")).alias(v) for v in values]
            )
            back.write.parquet(f"{folder}/back-{number}")
            known = known.unionByName(spark.read.parquet(f"{folder}/back-{number}"))
        raked = done.where(F.col("fate") == RAKED).select("node", *values)
        known = raked if known is None else known.unionByName(raked)
    return known

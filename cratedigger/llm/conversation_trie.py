"""The prefix trie of conversations: which openings they share, and how much text
one copy of each shared opening would save.

A node is a distinct sequence of first turns. Its key combines one hash for each
turn (of its number, role and text) by exclusive or, in 128 bits. Keys of all
prefixes are therefore running totals, which long conversations can take in parts,
and the key without the last turn is the parent's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedigger.llm.tree_contraction import subtree_totals
from cratedigger.sources.storage import new_run_dir

#: Turns (and ids) are handled in blocks of 2^12 numbers, so that no group is longer.
BLOCK_BITS = 12
_BEFORE_ALL = -(1 << 60)


def _before(totals: DataFrame, block: str, columns: dict[str, Column]) -> DataFrame:
    """Running totals over the blocks of each conversation up to the block before."""
    earlier = Window.partitionBy("conv_id").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("conv_id", block, *[F.coalesce(total.over(earlier), F.lit(0)).cast("bigint").alias(name) for name, total in columns.items()])


def number_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with turns numbered from 1 without gaps.

    The order is by turn (null first), then role and text; null roles and texts
    become empty. Repeated rows stay apart. Rows without a conv_id go.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("given"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("block", F.coalesce(F.shiftright("given", BLOCK_BITS), F.lit(_BEFORE_ALL)))
    sizes = turns.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy("conv_id", "block").orderBy(F.col("given").asc_nulls_first(), "role", "text")
    placed = turns.withColumn("place", F.row_number().over(within)).join(_before(sizes, "block", {"earlier": F.sum("n")}), ["conv_id", "block"])
    return placed.select("conv_id", (F.col("earlier") + F.col("place")).alias("turn"), "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the key of the prefix that it ends, and of the one before it."""
    hashed = turns.select(
        "conv_id",
        F.col("turn").alias("depth"),
        F.shiftright("turn", BLOCK_BITS).alias("block"),
        F.octet_length("text").cast("bigint").alias("bytes"),
        F.xxhash64("turn", "role", "text").alias("a"),
        F.xxhash64("text", "turn", "role").alias("b"),
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    blocks = hashed.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = _before(blocks, "block", {"earlier_a": F.bit_xor("a"), "earlier_b": F.bit_xor("b")})
    running = hashed.withColumns({"key_a": F.bit_xor("a").over(so_far), "key_b": F.bit_xor("b").over(so_far)}).join(earlier, ["conv_id", "block"])
    key = [F.col(f"key_{c}").bitwiseXOR(F.col(f"earlier_{c}")) for c in "ab"]
    return running.select(
        "conv_id", "depth", "bytes",
        F.struct(key[0].alias("a"), key[1].alias("b")).alias("node"),
        F.struct(key[0].bitwiseXOR(F.col("a")).alias("a"), key[1].bitwiseXOR(F.col("b")).alias("b")).alias("parent"),
    )


def _hash_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids in each node, ascending and joined by commas.

    Ids are joined in blocks first, so the one task that must read a node's ids in
    order gets few rows even where very many conversations end; it holds one block."""

    schema = pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            finished = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if own == node:
                    digest.update(b",")
                else:
                    finished.append({"node": node, "ends_sha256": digest and digest.hexdigest()})
                    node, digest = own, hashlib.sha256()
                digest.update(ids.as_buffer())
            yield pa.RecordBatch.from_pylist([f for f in finished if f["node"]], schema)
        if node:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], schema)

    blocks = ends.groupBy("node", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(run, "node struct<a: bigint, b: bigint>, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` (conv_id, turn, role, text) are numbered as by ``number_turns``;
    ``conversations`` (conv_id) may add ones without turns. Returns conv_id (the
    smallest that starts so), depth (number of turns), parent_conv_id (the parent's
    conv_id, null at the root), n_convs (conversations that start so), n_children,
    n_leaves (longest sequences below, or the node itself), saved_tokens (over the
    subtree: bytes of each node's last turn times the conversations that repeat it) and
    ends_sha256 (hash of the ids of the conversations that end here). Equal
    conversations share all nodes. Without any conversation there are no rows. Other
    columns aren't read.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "trie")
    _prefixes(turns).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")

    ids = prefixes.select("conv_id") if conversations is None else prefixes.select("conv_id").unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")))
    root = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    # An id without turns ends at the root; any turn lies deeper.
    ends = ids.distinct().select("conv_id", F.struct(F.lit(0).cast("bigint").alias("depth"), root.alias("node")).alias("end"))
    ends = ends.unionByName(prefixes.select("conv_id", F.struct("depth", "node").alias("end"))).groupBy("conv_id").agg(F.max("end").alias("end"))
    ends = ends.select("conv_id", F.col("end.node").alias("node"))

    nodes = prefixes.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("bytes").alias("bytes"),
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
    )
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"),
        F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("bytes"), "conv_id", "n_convs",
    )
    nodes = nodes.unionByName(top)
    kids = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    nodes.join(kids, "node", "left").withColumn("kids", F.coalesce("kids", F.lit(0))).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    own = nodes.withColumns({"n_leaves": (F.col("kids") == 0).cast("bigint"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")})
    totals = subtree_totals(spark, own, ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "node").join(_hash_ids(ends), "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )

"""Mix documents of several sources to target weights, by pivotal rounding.

To reach its target, a source takes each document a fractional number of times.
Whole copies are plain; the fractions left are settled against each other: two
documents meet, and words pass at random from one to the other until one
fraction is 0 or 1. The expected copies of a document and the words of the pair
stay as they were. Groups of documents settle all but one of their number, the
ones left over meet in the next level of a tree, and a source's last one is
rounded. All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedigger.sources.storage import cut_lineage

#: Documents that meet in one group of the tree, about.
GROUP = 128


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3) -> DataFrame:
    """source, source_size and target, from a table with one row per document
    (source, size). Sources weigh ``weights`` in turn, by code point with null
    last, and share the total size. A target stops at ``max_repeats`` times its
    source; the rest is shared by weight again, until no target is above.

    Written as one threshold: sorted by how soon they fill, the first k sources
    stop and the others get a common share per weight. There is one row per
    source, so these sorts are small.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    sources = sources.withColumn("weight", weight).withColumn("cap", cap)
    soonest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total, weights_all = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    left = total - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    share = left / (weights_all - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    sources = sources.withColumn("share", share).withColumn("full", F.col("share") * F.col("weight") >= F.col("cap"))
    # The share that the first source which doesn't fill sees holds for all after it.
    common = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source", "share"))).over(everything)["share"]
    target = F.when(F.col("full"), F.col("cap")).otherwise(common * F.col("weight"))
    return sources.select("source", "source_size", F.least(target, F.col("cap")).alias("target"))


def _duel(held: Column, new: Column, chance: Column) -> tuple[Column, Column]:
    """Fractions of two documents (part, size) after words have passed between
    them until one is whole."""
    p, a, q, b = held["part"], held["size"], new["part"], new["size"]
    # Most that the held fraction can rise and fall, given the other one's room.
    rise = F.least(1 - p, q * b / a)
    fall = F.least(p, (1 - q) * b / a)
    up = chance * (rise + fall) < fall
    p_new = F.when(up, F.when(1 - p <= q * b / a, 1.0).otherwise(p + rise)).otherwise(F.when(p <= (1 - q) * b / a, 0.0).otherwise(p - fall))
    q_new = F.when(up, F.when(q * b / a <= 1 - p, 0.0).otherwise(q - rise * a / b)).otherwise(F.when((1 - q) * b / a <= p, 1.0).otherwise(q + fall * a / b))
    return p_new, q_new


def _settle(members: Column, seed: int) -> Column:
    """All members of a group, with at most one fraction left open. Large ones
    come first, so that what stays open is small."""

    def chance(x: Column) -> Column:
        return (F.pmod(F.xxhash64(F.lit(seed), x["doc_id"], x["size"], x["n"]), F.lit(1 << 52)) + 0.5) / float(1 << 52)

    def whole(part: Column) -> Column:
        return (part <= 0.0) | (part >= 1.0)

    def step(state: Column, x: Column) -> Column:
        held = state["held"]
        p, q = _duel(held, x, chance(x))
        a, b = held.withField("part", p), x.withField("part", q)
        meet = F.when(whole(p), F.struct(F.array_append(state["done"], a).alias("done"), b.alias("held"))).otherwise(
            F.struct(F.array_append(state["done"], b).alias("done"), a.alias("held"))
        )
        aside = F.struct(F.array_append(state["done"], held).alias("done"), x.alias("held"))
        return F.when(whole(held["part"]), aside).otherwise(meet)

    ordered = F.reverse(F.array_sort(members))
    start = F.struct(F.slice(ordered, 1, 0).alias("done"), F.element_at(ordered, 1).alias("held"))
    return F.aggregate(F.slice(ordered, 2, F.size(ordered)), start, step, lambda s: F.array_append(s["done"], s["held"]))


def _pivotal(units: DataFrame, seed: int) -> DataFrame:
    """``units`` (source, size, doc_id, n, part) with every part rounded to 0 or 1."""
    settled, level, few = None, 0, False
    while not few:
        sources = units.groupBy(F.col("source").alias("s")).agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
        few = sources.where("groups > 1").isEmpty()
        group = F.pmod(F.xxhash64(F.lit(seed + level), "doc_id", "size", "n"), F.col("groups"))
        groups = (
            units.join(sources, F.col("source").eqNullSafe(F.col("s")))
            .select("source", group.alias("group"), F.struct("size", "doc_id", "n", "part").alias("member"))
            .groupBy("source", "group")
            .agg(_settle(F.collect_list("member"), seed + level).alias("members"))
        )
        units = cut_lineage(groups.select("source", F.explode("members").alias("m")).select("source", "m.*"))
        done = units if few else units.where("part <= 0 or part >= 1")
        settled = done if settled is None else settled.unionByName(done)
        units, level = units.where("part > 0 and part < 1"), level + 1
    return settled.withColumn("part", F.round("part"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words of the text), source_size, target (words
    the source should give), copies and taken (size times copies). A document is
    taken at most ``max_repeats`` times, rounded up. One row per input row; rows
    that are equal in doc_id, source and size are taken equally often. A text
    without words, null included, is never taken. The result depends only on the
    rows and the seed. Other columns of ``docs`` are not read.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    units = cut_lineage(sizes.groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("n")))
    targets = cut_lineage(source_targets(units.select("source", (F.col("size") * F.col("n")).alias("size")), weights, max_repeats))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    units = units.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    units = units.withColumn("ratio", F.when(F.col("size") > 0, ratio).otherwise(F.lit(0.0)))
    units = units.withColumn("whole", F.floor(F.col("ratio") + 1e-9)).withColumn("part", F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0)))
    open_ = units.where("part > 1e-9").select("source", (F.col("size") * F.col("n")).cast("double").alias("size"), "doc_id", "n", "part")
    extra = _pivotal(open_, seed).where("part = 1").select(F.col("source").alias("s"), F.col("doc_id").alias("d"), F.col("size").alias("z"))
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")) & ((F.col("size") * F.col("n")).cast("double") == F.col("z"))
    copies = (F.col("whole") + F.when(F.col("z").isNotNull(), 1).otherwise(0)).cast("bigint")
    return (
        units.join(extra, same, "left")
        .withColumn("copies", copies)
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n"))))
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3, seed: int = 17) -> DataFrame:
    """The mixed documents: each row of ``docs`` as many times as the mix takes
    it, all columns unchanged. Rows that share a doc_id must be equal."""
    copies = mix_sources(docs, weights, max_repeats, seed).where("copies > 0").select("doc_id", "copies").distinct()
    copies = copies.withColumnsRenamed({"doc_id": "_taken_id", "copies": "_copies"})
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_taken_id"]))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)

"""Release similarity by shared buyers (Jaccard), exact, without pairing every
release a very active buyer bought.

Buyers of a release are the distinct users with a purchase fact on it. They are put in
one order, the least active first. Two releases that share at least two buyers share one
that is the last buyer of neither, so only such buyers bring releases together. As very
active buyers mostly come last, they bring few. Of the releases that share a single buyer
with another one, those with the fewest buyers are the most similar, so the first few of
each buyer are enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedigger.operators.loading import dense_index
from cratedigger.sources.storage import cut_lineage

#: Releases in each of two lists whose pairs one row stands for.
PAIR_BLOCK = 1000


def buyers(facts: DataFrame) -> DataFrame:
    """Distinct (user_id, release_id) with a purchase."""
    return (
        facts.where((F.col("purchased") == 1) & F.col("user_id").isNotNull() & F.col("input_release_id").isNotNull())
        .select("user_id", F.col("input_release_id").alias("release_id"))
        .distinct()
    )


def release_similarity_top(facts: DataFrame, k: int = 10, block: int = PAIR_BLOCK) -> DataFrame:
    """The ``k`` most similar releases per release by buyer Jaccard (ties by
    neighbour id), exact. The releases of a buyer are paired in lists of about ``block``."""
    pairs = cut_lineage(buyers(facts))
    active = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg"))
    numbered = dense_index(active, ["user_id"]).select("user_id", (F.shiftleft("deg", 32) + F.col("_index")).alias("user"))
    bought = pairs.join(numbered, "user_id").select("user", "release_id")
    sizes = bought.groupBy("release_id").agg(F.count(F.lit(1)).alias("n"), F.max("user").alias("last"))
    bought = cut_lineage(bought.join(sizes, "release_id"))
    release = F.struct("release_id", "n", "last")

    # Releases that share a buyer who is the last of neither.
    early = bought.where("user < last")
    parts = early.groupBy("user").agg(F.ceil(F.count(F.lit(1)) / block).alias("_parts"))
    dealt = early.join(parts, "user").groupBy("user", F.pmod(F.xxhash64("release_id"), F.col("_parts")).alias("_part"))
    lists = dealt.agg(F.collect_list(release).alias("list")).drop("_part")
    # Lists of one buyer lie in one task after the join, so they are dealt out again.
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = lists.join(lists.select("user", F.col("list").alias("others")), "user").repartition(tasks)
    met = met.select(F.explode("list").alias("a"), "others", F.lit(1).alias("shared"))

    # The smallest releases of each buyer, for those that share nobody else.
    place = F.row_number().over(Window.partitionBy("user").orderBy("n", "release_id"))
    smallest = bought.withColumn("_place", place).where(F.col("_place") <= k + 1).groupBy("user").agg(F.collect_list(release).alias("others"))
    single = bought.join(smallest, "user").select(release.alias("a"), "others", F.lit(0).alias("shared"))

    # Lists travel to the task of their release, and are written out only there.
    near = met.unionByName(single).select("a.*", "others", "shared").repartition("release_id")
    near = near.select("release_id", "n", "last", "shared", F.explode("others").alias("b"))
    near = near.select("release_id", "n", "last", F.col("b.release_id").alias("b"), F.col("b.n").alias("n_b"), F.col("b.last").alias("last_b"), "shared")
    near = near.where("release_id != b").groupBy("release_id", "n", "last", "b", "n_b", "last_b").agg(F.sum("shared").alias("c"))

    def jaccard(c: Column) -> Column:
        return c / (F.col("n") + F.col("n_b") - c)

    # The last buyer of one may be shared too. That is only looked up where it can matter.
    near = near.withColumn("least", jaccard(F.greatest("c", F.lit(1))))
    of_release = Window.partitionBy("release_id")
    near = near.withColumn("_place", F.row_number().over(of_release.orderBy(F.desc("least"))))
    near = near.withColumn("_bar", F.max(F.when(F.col("_place") == k, F.col("least"))).over(of_release))
    near = near.where(F.col("_bar").isNull() | (jaccard(F.col("c") + 1) >= F.col("_bar")))
    asked = near.withColumns({"user": F.least("last", "last_b"), "of": F.when(F.col("last") < F.col("last_b"), F.col("b")).otherwise(F.col("release_id"))})
    has = bought.select("user", F.col("release_id").alias("of"), F.lit(1).alias("_has"))
    found = asked.join(has, ["user", "of"], "left").withColumn("jaccard", jaccard(F.col("c") + F.coalesce("_has", F.lit(0))))
    top = found.withColumn("rank", F.row_number().over(of_release.orderBy(F.desc("jaccard"), "b"))).where(F.col("rank") <= k)
    return top.select("release_id", F.col("rank").cast("int").alias("rank"), F.col("b").alias("neighbour_id"), "jaccard")


def _by_buyers(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Releases grouped by who bought them. Returns each release with its ``group``, and
    each group with its number of releases (``members``) and its ``users``: one number for
    each buyer, those with fewer releases first."""
    pairs = cut_lineage(buyers(facts))
    active = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg"))
    numbered = dense_index(active, ["user_id"]).select("user_id", (F.shiftleft("deg", 32) + F.col("_index")).alias("user"))
    sets = pairs.join(numbered, "user_id").groupBy("release_id").agg(F.array_sort(F.collect_list("user")).alias("users"))
    sets = cut_lineage(sets)
    groups = sets.groupBy("users").agg(F.min("release_id").alias("group"), F.count(F.lit(1)).alias("members"))
    groups = cut_lineage(groups.withColumn("n", F.size("users")))
    return sets.join(groups.select("users", "group", "members"), "users").select("release_id", "group", "members"), groups


def _overlapping(groups: DataFrame, threshold: float, size_bits: int) -> DataFrame:
    """Pairs (a, b) of different groups whose buyer Jaccard is at least ``threshold``, once each.

    Two groups of sizes n and m that reach the threshold share at least
    ``c = threshold / (1 + threshold) * (n + m)`` buyers. So the first ``n - c + 1`` buyers of one
    and the first ``m - c + 1`` of the other have one in common. As very active buyers
    come last, they seldom count among these. Groups meet by this buyer and by both
    sizes, rounded down to ``size_bits`` binary digits.
    """
    spare = F.greatest(F.length(F.bin("n")) - size_bits, F.lit(0))
    sized = groups.withColumn("_spare", spare).withColumn("size", F.expr("shiftleft(shiftright(n, _spare), _spare)"))
    other = sized.groupBy(F.col("size").alias("other")).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    near = (F.col("most") >= F.col("n") * threshold - 1e-9) & (F.col("least") * threshold <= F.col("n") + 1e-9)
    shared = F.ceil((F.col("n") + F.col("least")) * (threshold / (1 + threshold)) - 1e-9)
    # One row for each size, of which there are few.
    keys = sized.join(F.broadcast(other), near).withColumn("first", (F.col("n") - F.greatest(shared, F.lit(1)) + 1).cast("int")).where("first > 0")
    keys = keys.select("group", "size", "other", F.explode(F.slice("users", F.lit(1), F.col("first"))).alias("user"))
    large = keys.where("size >= other").select("user", F.col("size").alias("s"), F.col("other").alias("t"), F.col("group").alias("a"))
    small = keys.where("size <= other").select("user", F.col("other").alias("s"), F.col("size").alias("t"), F.col("group").alias("b"))
    met = large.join(small, ["user", "s", "t"]).where("s > t or a < b").select("a", "b").distinct()
    for side in ("a", "b"):
        met = met.join(groups.select(F.col("group").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("users", "n", "members")]), side)
    met = met.withColumn("c", F.size(F.array_intersect("users_a", "users_b")))
    return met.withColumn("jaccard", F.col("c") / (F.col("n_a") + F.col("n_b") - F.col("c"))).where(F.col("jaccard") >= threshold)


def similar_release_pairs(facts: DataFrame, threshold: float = 0.5, size_bits: int = 4) -> DataFrame:
    """Pairs ``release_a < release_b`` whose buyer Jaccard is at least
    ``threshold``, with that Jaccard.

    Releases with the same buyers are compared once for all (``_overlapping``). Their pairs are
    only written out at the end, from lists of about ``PAIR_BLOCK`` releases on either side,
    and never shuffled: there are as many as the square of the largest group.
    The values are exact, so the estimate error is zero and nothing is missed.
    """
    releases, groups = _by_buyers(facts)
    found = _overlapping(groups, threshold, size_bits)
    # The larger group of a pair keeps its lists, the smaller one is written out for it.
    first = (F.col("members_a") > F.col("members_b")) | ((F.col("members_a") == F.col("members_b")) & (F.col("a") < F.col("b")))
    links = found.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("to"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("group"), "jaccard")
    links = links.unionByName(groups.where("members > 1").select(F.col("group").alias("to"), "group", F.lit(1.0).alias("jaccard")))

    def listed(rows: DataFrame, by: list[str], total: Column, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("release_id"), F.ceil(total / PAIR_BLOCK))
        return rows.groupBy(*by, block.alias("_block")).agg(F.collect_list("release_id").alias(name)).drop("_block")

    others = links.join(releases, "group").withColumn("own", F.col("to") == F.col("group"))
    counts = others.groupBy("to", "jaccard", "own").agg(F.count(F.lit(1)).alias("total"))
    right = listed(others.join(counts, ["to", "jaccard", "own"]), ["to", "jaccard", "own"], F.col("total"), "right")
    left = listed(releases, ["group"], F.col("members"), "left").withColumnRenamed("group", "to")
    # Lists of one group lie in one task after the join, so they are dealt out again.
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = left.join(right, "to").repartition(tasks)
    pairs = lists.select("right", "own", "jaccard", F.explode("left").alias("x")).select("x", "own", "jaccard", F.explode("right").alias("y"))
    return pairs.where("not own or x < y").select(F.least("x", "y").alias("release_a"), F.greatest("x", "y").alias("release_b"), F.col("jaccard").alias("est_jaccard"))

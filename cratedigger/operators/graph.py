"""Approximate summaries and graph analytics over the feedback fact table.

The user-release graph has one node per distinct user and release and an edge
per (user, release) pair seen in the facts. Iterative algorithms run as
DataFrame joins and aggregations; every few rounds the working table is
checkpointed to the shared checkpoint folder so the lineage (and a recovery
after a lost executor) stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedigger.operators.loading import dense_index
from cratedigger.operators.reports import facts_on_calendar
from cratedigger.sources.storage import cut_lineage


def approx_distinct_users_per_day(facts: DataFrame, calendar: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per calendar date; at this
    precision small counts are counted exactly by the sketch's sparse mode."""
    joined = facts_on_calendar(facts.where(F.col("user_id").isNotNull()), calendar, "date")
    return joined.groupBy("date").agg(
        F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("long").alias("est_users")
    )


def approx_session_length_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile session length per device type from a
    mergeable quantile sketch (values reported are observed durations)."""
    kept = facts.where(F.col("session_duration").isNotNull())
    agg = kept.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("session_duration", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "device_type", "n", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def top_releases_in_stream(staged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most recommended releases in cleaned events, in one pass.

    Counting by release is a hash aggregate with map-side combining, so a popular
    release costs one row per partition before the shuffle; the counts are exact,
    which is within any approximation bound.
    """
    from cratedigger.functions.expressions import release_id_from_url
    from pyspark.sql import Window

    rid = release_id_from_url("input_url")
    counts = staged.select(rid.alias("release_id")).where(F.col("release_id").isNotNull()).groupBy("release_id").agg(
        F.count(F.lit(1)).alias("est_events")
    )
    order = [F.col("est_events").desc(), F.col("release_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "release_id", "est_events")


def feedback_edges(facts: DataFrame) -> DataFrame:
    """Distinct (user_id, release_id) pairs with both ends known."""
    return (
        facts.select("user_id", F.col("input_release_id").alias("release_id"))
        .where(F.col("user_id").isNotNull() & F.col("release_id").isNotNull())
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (src, dst), as (node, component):
    the smallest node that a chain of links reaches.

    Each round hooks every node's larger neighbours, then its smaller ones, to the
    least of them, until all nodes point at the least of their component. Long
    chains shrink by a constant factor a round, so few rounds are needed, and the
    loop ends only when nothing changes. Links with a null end are left out.
    """

    def hook(pairs: DataFrame, least: DataFrame) -> DataFrame:
        moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.where("a != b")

    up = links.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    links = cut_lineage(up.where("a != b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = hook(both.where("b > a"), least).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = hook(large, least).unionByName(least.select("a", F.col("m").alias("b")))
        links = cut_lineage(small.distinct())
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def graph_nodes(facts: DataFrame) -> DataFrame:
    """Every known user and release as one node: ``u:<user_id>`` or ``r:<release_id>``."""
    users = facts.where("user_id is not null").select(F.concat(F.lit("u:"), "user_id").alias("node"))
    releases = facts.where("input_release_id is not null").select(F.concat(F.lit("r:"), F.col("input_release_id").cast("string")).alias("node"))
    return users.unionByName(releases).distinct()


def graph_links(facts: DataFrame) -> DataFrame:
    """Distinct links (src, dst) from the node of a user to that of a release."""
    release = F.concat(F.lit("r:"), F.col("release_id").cast("string"))
    return feedback_edges(facts).select(F.concat(F.lit("u:"), "user_id").alias("src"), release.alias("dst"))


def user_release_components(facts: DataFrame) -> DataFrame:
    """Connected components of the user-release graph, one row per user: the least
    user_id of the component and how many users and releases it holds. A user
    without any known release is a component alone."""
    found = connected_components(graph_links(facts))
    labels = cut_lineage(graph_nodes(facts).join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label")))
    is_user = F.col("node").startswith("u:")
    user_id = F.when(is_user, F.expr("substring(node, 3)"))
    sizes = labels.groupBy("label").agg(
        F.min(user_id).alias("component"), F.count_if(is_user).alias("component_users"), F.count_if(~is_user).alias("component_releases")
    )
    return labels.where(is_user).join(sizes, "label").select(user_id.alias("user_id"), "component", "component_users", "component_releases")


def release_graph_rank(facts: DataFrame, damping: float = 0.85, tolerance: float = 2e-5, checkpoint_every: int = 5) -> DataFrame:
    """PageRank of release nodes in the undirected user-release graph.

    Every node passes its score in equal parts to its neighbours; a share
    ``1 - damping`` is spread uniformly over all nodes, and so is the score of
    nodes without neighbours. A round takes scores from users to releases and back, until
    no release's score changes by more than ``tolerance`` of itself. Each round shrinks the
    change by the square of the damping factor, so the loop ends.

    The links are kept twice, by user and by release, where each round finds them. So a
    round shuffles sums of scores, not links.
    """
    spark = facts.sparkSession
    links, nodes = cut_lineage(feedback_edges(facts)), graph_nodes(facts)
    n, n_links = nodes.count(), links.count()
    releases = facts.select(F.col("input_release_id").alias("release")).where("release is not null").distinct()
    users = dense_index(links.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_links")), ["user_id"], name="user")
    sizes = links.groupBy("release_id").agg(F.count(F.lit(1)).alias("release_links"))
    linked = users.count() + sizes.count()
    if n == 0:
        return releases.select(F.col("release").alias("release_id"), F.lit(0.0).alias("score"))
    # What every node gets besides its neighbours' parts. Nodes without neighbours
    # get only this and give it back to all, which fixes it.
    alone = (1 - damping) / n / (1 - damping * (n - linked) / n)
    edges = cut_lineage(links.join(users, "user_id").join(sizes, "release_id").select("user", "user_links", F.col("release_id").alias("release"), "release_links"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = {side: edges.select("user", "release", f"{side}_links").repartition(tasks, side).persist() for side in ("user", "release")}

    def passed(scores: DataFrame, source: str, target: str) -> DataFrame:
        part = F.sum(F.col("score") / F.col(f"{source}_links"))
        return by[source].join(scores, source).groupBy(target).agg((F.lit(alone) + F.lit(damping) * part).alias("score"))

    # Without the even share, scores would be in proportion to the number of links.
    start = F.lit(alone) + F.lit(damping / (2 * max(n_links, 1))) * F.col("user_links")
    scores, old, round_ = users.select("user", start.alias("score")), None, 0
    while True:
        round_ += 1
        new = passed(scores, "user", "release")
        new = cut_lineage(new) if round_ % checkpoint_every == 0 else new.persist()
        if old is not None:
            change = F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))
            delta = new.join(old.withColumnRenamed("score", "old"), "release").agg(change).first()[0]
            old.unpersist()
            if delta is None or delta < tolerance:
                break
        old, scores = new, passed(new, "release", "user")
    return releases.join(new, "release", "left").select(F.col("release").alias("release_id"), F.coalesce("score", F.lit(alone)).alias("score"))

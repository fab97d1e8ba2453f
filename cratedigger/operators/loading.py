"""Incremental loading: staged events to fact rows, surrogate ids, user upsert.

Every operator here works on any number of batches at once and gives the same
rows as applying it batch after batch in ``batch_id`` order. That lets a
backfill or a streaming micro-batch load many hour folders in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedigger.functions.expressions import date_key, release_id_from_url
from cratedigger.operators.cleaning import deal_events, time_hash
from cratedigger.schemas import FACT_COLUMNS, USER_CHANGES, USER_COLUMNS

# Number of hash buckets used to number rows densely in parallel.
ID_BUCKETS = 1024

_FACT_PAYLOAD = [c for c in FACT_COLUMNS if c not in ("feedback_id", "date_id", "input_release_id", "batch_id")]


def _nulls_last(c: str) -> list[Column]:
    """Sort fields that order a column ascending with NULLs last inside a struct."""
    return [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(f"{c}__value")]


def one_row_per_interaction(staged: DataFrame, collapse_anonymous: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """Keep one staged row per (batch, user, interaction time), NULLs equal.

    Rows with a NULL user also need an equal ``session_id`` unless
    ``collapse_anonymous`` is set. The survivor has the lowest ``session_id``,
    then the lowest ``email``, NULLs last. Columns in ``within`` must follow from the key.

    Implemented as ``min(struct)`` per key: a partial aggregate runs before the
    shuffle, so a very active account never lands whole in one task.
    """
    anon = F.when(F.col("user_id").isNull(), F.col("session_id"))
    keyed = staged.withColumn("_anon_session", F.lit(None).cast("string") if collapse_anonymous else anon)
    order = _nulls_last("session_id") + _nulls_last("email")
    rest = [c for c in staged.columns if c not in ("session_id", "email", "batch_id", "user_id", "interaction_timestamp", *within)]
    best = F.min(F.struct(*order, *[F.col(c) for c in rest])).alias("_best")
    grouped = keyed.groupBy("batch_id", "user_id", "interaction_timestamp", "_anon_session", *within).agg(best)
    return grouped.select(
        "batch_id",
        "user_id",
        "interaction_timestamp",
        *within,
        F.col("_best.session_id__value").alias("session_id"),
        F.col("_best.email__value").alias("email"),
        *[F.col(f"_best.{c}").alias(c) for c in rest],
    )


def fact_rows(staged: DataFrame, collapse_anonymous: bool = False, parts: int = ID_BUCKETS) -> DataFrame:
    """Deduplicated staged rows projected to fact columns (without ``feedback_id``).

    They are dealt into ``parts`` parts of each batch. ``_part``, ``interaction_timestamp``
    and ``session_id`` are kept for id ordering and dropped by ``assign_surrogate_ids``.
    """
    payload = [c for c in _FACT_PAYLOAD if c not in ("user_id", "session_id")]
    needed = staged.where(F.col("batch_id").isNotNull()).select(
        "batch_id", "user_id", "interaction_timestamp", "session_id", "email", release_id_from_url("input_url").alias("input_release_id"), *payload
    )
    rows = one_row_per_interaction(deal_events(needed, parts), collapse_anonymous, ["_part"])
    return rows.withColumn("date_id", date_key("interaction_timestamp")).drop("email")


def assign_surrogate_ids(rows: DataFrame, start_after: int) -> DataFrame:
    """Number fact rows densely: batch after batch in ``batch_id`` order, ids run
    from ``start_after + 1`` without gaps.

    A global ``row_number`` would pull every row into one partition. Instead the rows of
    each (batch, part) are counted, a running sum over those few counts gives every
    part its first id, and ``row_number`` runs inside each part, where its rows lie
    already. Within a batch the order is (``time_hash``, user_id, interaction time, session_id),
    so the ids are repeatable, whatever the number of parts.
    """
    # Counting by a column of the rows, and joining all rows, lets Spark use one shuffle for both.
    n_rows = F.count("session_id") + F.count_if(F.col("session_id").isNull())
    counts = rows.groupBy("batch_id", "_part").agg(n_rows.alias("_n"))
    # One row per (batch, part), numbered in order.
    running = Window.orderBy(F.col("batch_id").asc_nulls_first(), "_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = counts.select("batch_id", "_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy("batch_id", "_part").orderBy(
        time_hash(),
        F.col("user_id").asc_nulls_last(),
        F.col("interaction_timestamp").asc_nulls_last(),
        F.col("session_id").asc_nulls_last(),
    )
    numbered = rows.withColumn("_rn", F.row_number().over(within))
    joined = numbered.join(F.broadcast(offsets), ["batch_id", "_part"], "left")
    ided = joined.withColumn("feedback_id", (F.lit(start_after) + F.col("_offset") + F.col("_rn")).cast("long"))
    return ided.select(*FACT_COLUMNS)


def place_facts(staged: DataFrame, collapse_anonymous: bool = False) -> DataFrame:
    """Staged events that are dealt into parts of their batch, with ``_place``: for those that
    become facts, their number within the part (from 1), else NULL. The facts and their order
    are those of ``append_feedback_fact``. Stored with the events, the places spare a later
    job to bring all events together again."""
    anon = F.lit(None) if collapse_anonymous else F.when(F.col("user_id").isNull(), F.col("session_id"))
    order = [F.col(c).asc_nulls_last() for c in ("user_id", "interaction_timestamp", "session_id", "email")]
    within = Window.partitionBy("batch_id", "_part").orderBy(time_hash(), *order)
    key = F.struct("user_id", "interaction_timestamp", anon.cast("string").alias("session_id"))
    first = staged.withColumn("_first", F.col("batch_id").isNotNull() & ~key.eqNullSafe(F.lag(key).over(within)))
    place = F.count_if("_first").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return first.withColumn("_place", F.when(F.col("_first"), place).cast("int")).drop("_first")


def placed_facts(placed: DataFrame, start_after: int) -> DataFrame:
    """The fact rows of events with stored places, with ids above ``start_after``. Only one
    short row for each part of a batch is shuffled."""
    rows = placed.where(F.col("_place").isNotNull())
    running = Window.orderBy("batch_id", "_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = rows.groupBy("batch_id", "_part").agg(F.max("_place").cast("long").alias("_n"))
    offsets = counts.select("batch_id", "_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    numbered = rows.join(F.broadcast(offsets), ["batch_id", "_part"])
    derived = {
        "feedback_id": F.lit(start_after) + F.col("_offset") + F.col("_place"),
        "date_id": date_key("interaction_timestamp"),
        "input_release_id": release_id_from_url("input_url"),
    }
    return numbered.select(*[derived[c].alias(c) if c in derived else c for c in FACT_COLUMNS])


def dense_index(df: DataFrame, order: list[str], buckets: int = ID_BUCKETS, name: str = "_index") -> DataFrame:
    """Number rows 0, 1, 2, ... without gaps, in parallel.

    Rows are hashed into buckets, buckets are counted (a table of at most
    ``buckets`` rows), a running sum gives each bucket its first number, and
    ``row_number`` runs inside each bucket ordered by ``order``. The numbering is
    repeatable; it follows (bucket, order), not the global value order.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_bucket", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    numbered = keyed.withColumn("_rn", F.row_number().over(within)).join(offsets, "_bucket", "inner")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_rn") - 1).cast("long")).drop(
        "_bucket", "_rn", "_offset"
    )


def append_feedback_fact(
    staged: DataFrame, start_after: int, collapse_anonymous: bool = False, parts: int = ID_BUCKETS
) -> DataFrame:
    """Fact rows of staged batches, with ids above ``start_after``, in fact layout. Each batch
    is dealt into ``parts`` parts."""
    return assign_surrogate_ids(fact_rows(staged, collapse_anonymous, parts), start_after)


def user_interaction_span(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """First and latest calendar date, and number of distinct dates, per non-NULL user
    over fact rows whose ``date_id`` lies in the calendar."""
    dates = calendar.select("date_id", "date")
    joined = facts.select("user_id", "date_id").where(F.col("user_id").isNotNull()).join(dates, "date_id", "inner")
    return joined.groupBy("user_id").agg(
        F.min("date").alias("first_interaction_date"),
        F.max("date").alias("latest_interaction_date"),
        F.count_distinct("date").alias("n_days"),
    )


def latest_profiles(staged: DataFrame, by_batch: bool = True, per_batch: bool = False) -> DataFrame:
    """One staged row per non-NULL user (with ``per_batch``: per user and batch): from
    the latest batch (unless ``by_batch`` is off), then the latest interaction time,
    then the lowest ``session_id`` and ``email`` (NULLs last).

    Two aggregations, each pre-aggregated before its shuffle: the lowest
    (session, email) per (user, batch, time), then the greatest (batch, time)
    per user. A very active account therefore costs one row per input
    partition, never a whole group in one task.
    """
    profile = ["username", "age", "country", "city"]
    batch = F.col("batch_id") if by_batch else F.lit(None).cast("string")
    known = staged.where(F.col("user_id").isNotNull()).withColumn("batch_id", batch)
    if per_batch:  # a user's events of one batch are few enough for one task, and both steps share its shuffle
        profiles = known.select("user_id", "batch_id", "interaction_timestamp", "session_id", "email", *profile)
        known = profiles.repartition("user_id", "batch_id")
    per_instant = (
        known.groupBy("user_id", "batch_id", "interaction_timestamp")
        .agg(F.min(F.struct(*_nulls_last("session_id"), *_nulls_last("email"), *profile)).alias("_p"))
    )
    latest = per_instant.groupBy("user_id", *["batch_id"][: int(per_batch)]).agg(
        F.max(
            F.struct(
                F.col("batch_id").isNotNull().alias("b_known"),
                F.col("batch_id").alias("b"),
                F.col("interaction_timestamp").isNotNull().alias("t_known"),
                F.col("interaction_timestamp").alias("t"),
                F.col("_p"),
            )
        ).alias("_l")
    )
    return latest.select(
        "user_id",
        F.col("_l._p.username").alias("username"),
        F.col("_l._p.email__value").alias("email"),
        F.col("_l._p.age").alias("age"),
        F.col("_l._p.country").alias("country"),
        F.col("_l._p.city").alias("city"),
        F.col("_l.t").alias("interaction_timestamp"),
        *([F.col("batch_id")] if per_batch else [F.col("_l.b").alias("batch_id")]),
    )


def fact_dates(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """First and latest calendar date of each non-NULL user in each batch of ``facts``, as
    user changes without a profile."""
    dates = F.broadcast(calendar.select("date_id", "date"))
    dated = facts.where(F.col("user_id").isNotNull()).join(dates, "date_id", "inner")
    spans = dated.groupBy("user_id", "batch_id").agg(F.min("date").alias("first_date"), F.max("date").alias("latest_date"))
    return spans.select(*[F.col(f.name) if f.name in spans.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in USER_CHANGES])


def user_changes(staged: DataFrame, facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """What a load says of each user: one row for each user and batch, with the profile
    from ``staged`` and the dates of the batch's ``facts``."""
    profiles = latest_profiles(staged, per_batch=True).withColumn("own_date", F.to_date("interaction_timestamp"))
    dates = fact_dates(facts, calendar).select("user_id", "batch_id", "first_date", "latest_date")
    return profiles.join(dates, ["user_id", "batch_id"], "left").select(*USER_CHANGES.fieldNames())


def merge_user_changes(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One change for each user: the profile of the latest batch, and the dates of all. The
    order and number of the loads doesn't matter. With ``by``, one for each of its values."""
    profile = ["batch_id", "username", "email", "age", "country", "city", "own_date"]
    merged = changes.groupBy(*by, "user_id").agg(
        F.max(F.struct(*profile)).alias("_p"), F.min("first_date").alias("first_date"), F.max("latest_date").alias("latest_date")
    )
    return merged.select(*by, "user_id", *[f"_p.{c}" for c in profile], "first_date", "latest_date").select(*by, *USER_CHANGES.fieldNames())


def users_of_changes(merged: DataFrame) -> DataFrame:
    """Rows for the user dimension from merged changes. Users that only facts without a batch
    name have none. Without a fact in the calendar, both dates are the profile's own."""
    return merged.where(F.col("batch_id").isNotNull()).select(
        *USER_COLUMNS[:6],
        F.coalesce("first_date", "own_date").alias("first_interaction_date"),
        F.coalesce("latest_date", "own_date").alias("latest_interaction_date"),
    )


def upsert_user_dim(target: DataFrame, source: DataFrame) -> DataFrame:
    """Type-1 merge on ``user_id``.

    Every target row whose id matches a source row takes all the source's values,
    NULLs included; target rows with a NULL or unmatched id stay as they are;
    source users missing from the target are inserted. Nothing is deleted and
    repeated target rows stay repeated.
    """
    src = source.select(*USER_COLUMNS)
    renamed = src.select(*[F.col(c).alias(f"_s_{c}") for c in USER_COLUMNS])
    merged = target.join(renamed, target["user_id"] == renamed["_s_user_id"], "left")
    matched = F.col("_s_user_id").isNotNull()
    updated = merged.select(
        *[F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in USER_COLUMNS]
    )
    inserted = src.join(target.select("user_id").where(F.col("user_id").isNotNull()).distinct(), "user_id", "left_anti")
    return updated.unionByName(inserted)

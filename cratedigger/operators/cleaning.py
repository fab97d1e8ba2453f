"""Feedback cleaning: raw events (flat or nested) to the staged layout.

Every step is a projection except the final de-duplication, so Catalyst fuses
them into one stage and the only shuffle of a cleaning run is the dedup.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cratedigger.functions.expressions import (
    SENTINELS,
    parse_event_time,
    strip,
    title,
    uint,
    yes_no,
)
from cratedigger.schemas import STAGED_COLUMNS

# Raw column name -> staged column name, for the fields that change name.
RAW_TO_STAGED = {
    "location_country": "country",
    "location_city": "city",
    "purchased_status": "purchased",
    "added_to_wantlist_status": "added_to_wantlist",
    "purchased_count": "n_recs_purchased",
    "added_to_wantlist_count": "n_recs_added_in_wantlist",
}

TITLE_CASED = ("country", "city", "device_type", "device_browser")
UNSIGNED = ("age", "recommendation_rank", "would_recommend_to_friend_rank")
YES_NO = ("purchased", "added_to_wantlist", "shared_with_friends")
EVENT_KEY = ("batch_id", "session_id", "user_id", "interaction_timestamp", "email")
# Columns that identify where a row came from rather than what it says.
LINEAGE = ("batch_id", "file_name")


def flatten_events(nested: DataFrame) -> DataFrame:
    """Nested JSON events to the flat raw layout: ``location``, ``device``,
    ``session``, ``purchased`` and ``added_to_wantlist`` records become
    prefixed scalar columns; all other fields pass through."""
    flat = {
        "location_country": F.col("location.country"),
        "location_city": F.col("location.city"),
        "device_type": F.col("device.type"),
        "device_os": F.col("device.os"),
        "device_browser": F.col("device.browser"),
        "session_id": F.col("session.session_id"),
        "session_duration": F.col("session.session_duration"),
        "n_clicks": F.col("session.n_clicks"),
        "purchased_status": F.col("purchased.status"),
        "purchased_count": F.col("purchased.count"),
        "added_to_wantlist_status": F.col("added_to_wantlist.status"),
        "added_to_wantlist_count": F.col("added_to_wantlist.count"),
    }
    nested_names = {"location", "device", "session", "purchased", "added_to_wantlist"}
    keep = [F.col(c) for c in nested.columns if c not in nested_names]
    return nested.select(*keep, *[v.alias(k) for k, v in flat.items()])


def nest_events(flat: DataFrame) -> DataFrame:
    """The flat raw layout back to nested JSON events (inverse of ``flatten_events``)."""
    records = {
        "location": F.struct(F.col("location_country").alias("country"), F.col("location_city").alias("city")),
        "device": F.struct(
            F.col("device_type").alias("type"), F.col("device_os").alias("os"), F.col("device_browser").alias("browser")
        ),
        "session": F.struct("session_id", "session_duration", "n_clicks"),
        "purchased": F.struct(F.col("purchased_status").alias("status"), F.col("purchased_count").alias("count")),
        "added_to_wantlist": F.struct(
            F.col("added_to_wantlist_status").alias("status"), F.col("added_to_wantlist_count").alias("count")
        ),
    }
    return flat.select(
        "username", "email", "user_id", records["location"].alias("location"), records["device"].alias("device"),
        "age", "feedback", "input_url", "recommendation_rank", "would_recommend_to_friend_rank",
        records["session"].alias("session"), records["purchased"].alias("purchased"),
        records["added_to_wantlist"].alias("added_to_wantlist"), "familiarity", "shared_with_friends",
        "recommendation_relevance", "interaction_timestamp", *[c for c in LINEAGE if c in flat.columns],
    )


def rename_raw_columns(raw: DataFrame) -> DataFrame:
    """Give location, purchase and wantlist fields their staged names."""
    return raw.withColumnsRenamed({k: v for k, v in RAW_TO_STAGED.items() if k in raw.columns})


def nullify_sentinels(df: DataFrame, exclude: Iterable[str] = LINEAGE) -> DataFrame:
    """Strip every string column; empty text, ``n/a`` and ``none`` become NULL.

    Stripping is its own projection: the sentinel test then reads the stripped
    column twice, and Catalyst keeps the two projections apart rather than
    computing the strip again for each use.
    """
    skip = set(exclude)
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]
    stripped = df.withColumns({c: strip(c) for c in cols})
    return stripped.withColumns({c: F.when(~F.lower(c).isin(*SENTINELS), F.col(c)) for c in cols})


def title_case(df: DataFrame, cols: Sequence[str] = TITLE_CASED) -> DataFrame:
    """Title-case the given text columns (``device_os`` is deliberately not among
    the defaults, so ``macOS`` and ``iOS`` survive)."""
    return df.withColumns({c: title(c) for c in cols})


def cast_unsigned(
    df: DataFrame, cols: Sequence[str] | None = None, strict: bool = False, assume_stripped: bool = False
) -> DataFrame:
    """Cast ``age`` and every column whose name ends in ``rank`` to an unsigned
    32-bit integer held as bigint; bad values become NULL (or raise if strict)."""
    if cols is None:
        cols = [c for c in df.columns if c == "age" or c.endswith("rank")]
    return df.withColumns({c: uint(c, strict=strict, assume_stripped=assume_stripped) for c in cols})


def yes_no_flags(df: DataFrame, cols: Sequence[str] = YES_NO, assume_stripped: bool = False) -> DataFrame:
    """yes -> 1, no -> 0, anything else NULL, ignoring case and padding."""
    return df.withColumns({c: yes_no(c, assume_stripped) for c in cols})


def parse_event_times(df: DataFrame, col: str = "interaction_timestamp") -> DataFrame:
    """Parse the event time leniently: text that is not an exact UTC ISO time becomes
    NULL and the row stays."""
    return df.withColumn(col, parse_event_time(col))


def dedup_events(df: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """One row per event key, NULLs equal. Which of several differing rows survives
    is not defined; exact copies collapse to one."""
    return df.dropDuplicates(list(keys))


def batch_parts(batches: int, parts: int = 1024) -> int:
    """Into how many parts to deal each of so many hour batches: enough for many tasks if
    there are few batches, and few files for each if there are many."""
    return -(-parts // max(batches, 1))


def time_hash() -> Column:
    """A number below 2^20 from the interaction time."""
    text = F.coalesce(F.date_format("interaction_timestamp", "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    return F.conv(F.substring(F.md5(text), 1, 5), 16, 10).cast("bigint")


def deal_events(df: DataFrame, parts: int) -> DataFrame:
    """Shuffle events into ``parts`` parts of each batch, which are ranges of
    ``time_hash``. The part is left in ``_part``. Grouping by batch, part and time, or writing a folder for each
    batch, then needs no other shuffle."""
    return df.withColumn("_part", F.shiftright(time_hash() * parts, 20)).repartition("batch_id", "_part")


def dedup_batches(df: DataFrame, batches: int) -> DataFrame:
    """``dedup_events`` for the events of so many batches, dealt so that they can be written
    as they are. Their part of the batch is left in ``_part``."""
    return dedup_events(deal_events(df, batch_parts(batches)), [*EVENT_KEY, "_part"])


def clean_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """All per-row cleaning of the raw flat events, without de-duplication. Columns in
    ``keep`` stay beside the staged ones."""
    df = rename_raw_columns(raw)
    df = nullify_sentinels(df)
    df = title_case(df)
    df = cast_unsigned(df, UNSIGNED, assume_stripped=True)
    df = yes_no_flags(df, assume_stripped=True)
    df = parse_event_times(df)
    return df.select(*STAGED_COLUMNS, *keep)


def clean_feedback(raw: DataFrame) -> DataFrame:
    """Raw flat feedback events with ``batch_id`` -> the 24 staged columns plus
    ``batch_id``, one row per (batch, session, user, time, email)."""
    return dedup_events(clean_columns(raw))

"""Seeded test data: large raw event tables and ways to dirty any table.

Every random choice is a hash of (seed, purpose, row key), not ``rand(seed)``,
whose values change with the partition count. Equal parameters therefore give
equal rows however the work is split.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.expressions import hashed_int, hashed_unit
from cratedigger.operators.loading import dense_index
from cratedigger.schemas import RAW_FEEDBACK

# Value sets of generated events, as the feedback source draws them.
DEVICE_TYPES = ("laptop", "desktop", "mobile")
COMPUTER_OS = ("Windows", "macOS", "Linux")
MOBILE_OS = ("Android", "iOS")
BROWSERS = ("Chrome", "Firefox", "Safari", "Edge")
FEEDBACK_LABELS = ("like", "dislike", "neutral", "strong like", "strong dislike")
MAIL_DOMAINS = ("inbox.example", "postbox.example", "mailhub.example", "letters.example")
START = dt.datetime(2025, 1, 6)


def _pick(values: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def _uuid(seed: int, purpose: str, key: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(purpose), key.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def synthesize_feedback(
    spark: SparkSession,
    release_ids: DataFrame,
    places: DataFrame,
    n: int,
    seed: int = 42,
    empty_location_rate: float = 0.10,
    start: dt.datetime = START,
    span_seconds: int = 12 * 3600,
    n_users: int | None = None,
    skew: float = 1.0,
) -> DataFrame:
    """``n`` raw feedback events in the flat raw layout.

    By default each event has a user of its own, and all releases are as likely. With
    ``n_users``, users return, each with one profile. With ``skew`` above 1, users and
    releases are drawn by a power law: the most active of m has a share of
    m ** (-1 / skew), so 3 gives one account in a thousand a tenth of all events.

    Releases and places are drawn uniformly from the given lookups, joined on a
    dense index (no lookup is collected or broadcast blindly). Dependent fields
    follow the source's rules: dislikes rank 0-2 and others 3-5; sharing comes
    with a friend rank of 3-5, not sharing with 0-2; sessions up to 20 seconds
    have 0-2 clicks, longer ones 3-5; a purchase or wantlist add carries 1-5
    items, its absence 0.
    """
    rel = dense_index(release_ids.select("release_id").where(F.col("release_id").isNotNull()).distinct(), ["release_id"])
    plc = dense_index(places.select("country", "city").distinct(), ["country", "city"])
    n_rel = rel.count()
    n_plc = plc.count()
    if n_rel == 0:
        raise ValueError("no release ids to draw from")

    k = F.col("id")

    def u(purpose: str) -> Column:
        return hashed_unit(seed, F.lit(purpose), k)

    def i(purpose: str, m: int) -> Column:
        return hashed_int(seed, m, F.lit(purpose), k)

    def drawn(purpose: str, m: int) -> Column:
        return i(purpose, m) if skew == 1 else F.floor(F.pow(u(purpose), F.lit(skew)) * m).cast("long")

    who = k if n_users is None else drawn("who", n_users)
    dtype = i("device_type", 3)
    mobile = dtype == 2
    feedback = i("feedback", 5)
    negative = feedback.isin(1, 4)
    shared = u("shared") < 0.5
    duration = i("duration", 591) + 10
    bought = u("purchased") < 0.5
    wanted = u("wantlist") < 0.5
    fam = u("familiarity")
    rel_u = u("relevance")
    name = F.concat(F.lit("listener_"), F.substring(F.md5(F.concat(F.lit(f"{seed}|name|"), who.cast("string"))), 1, 10))
    events = spark.range(n).select(
        k,
        name.alias("username"),
        F.concat(name, F.lit("@"), _pick(MAIL_DOMAINS, hashed_int(seed, 4, F.lit("domain"), who))).alias("email"),
        _uuid(seed, "user", who).alias("user_id"),
        _pick(DEVICE_TYPES, dtype).alias("device_type"),
        F.when(mobile, _pick(MOBILE_OS, i("os", 2))).otherwise(_pick(COMPUTER_OS, i("os", 3))).alias("device_os"),
        _pick(BROWSERS, i("browser", 4)).alias("device_browser"),
        (hashed_int(seed, 25, F.lit("age"), who) + 21).cast("string").alias("age"),
        _pick(FEEDBACK_LABELS, feedback).alias("feedback"),
        F.when(negative, i("rank", 3)).otherwise(i("rank", 3) + 3).cast("string").alias("recommendation_rank"),
        F.when(shared, i("friend", 3) + 3).otherwise(i("friend", 3)).cast("string").alias("would_recommend_to_friend_rank"),
        _uuid(seed, "session", k).alias("session_id"),
        duration.cast("long").alias("session_duration"),
        F.when(duration <= 20, i("clicks", 3)).otherwise(i("clicks", 3) + 3).cast("long").alias("n_clicks"),
        F.when(bought, "yes").otherwise("no").alias("purchased_status"),
        F.when(bought, i("bought_n", 5) + 1).otherwise(0).cast("long").alias("purchased_count"),
        F.when(wanted, "yes").otherwise("no").alias("added_to_wantlist_status"),
        F.when(wanted, i("wanted_n", 5) + 1).otherwise(0).cast("long").alias("added_to_wantlist_count"),
        F.when(fam < 0.7, "new").otherwise("known").alias("familiarity"),
        F.when(shared, "yes").otherwise("no").alias("shared_with_friends"),
        F.when(rel_u < 0.15, "to_similar").when(rel_u < 0.30, "to_different").otherwise("balanced").alias(
            "recommendation_relevance"
        ),
        F.date_format(
            F.timestamp_seconds(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp())) + i("time", span_seconds)),
            "yyyy-MM-dd'T'HH:mm:ss'Z'",
        ).alias("interaction_timestamp"),
        drawn("release", n_rel).cast("long").alias("_rel_idx"),
        F.when(u("location") >= empty_location_rate, i("place", max(n_plc, 1))).alias("_plc_idx"),
    )
    joined = events.join(rel.withColumnRenamed("_index", "_rel_idx"), "_rel_idx", "inner").join(
        plc.withColumnRenamed("_index", "_plc_idx"), "_plc_idx", "left"
    )
    out = joined.select(
        "*",
        F.concat(F.lit("https://records.example/release/"), F.col("release_id").cast("string")).alias("input_url"),
        F.col("country").alias("location_country"),
        F.col("city").alias("location_city"),
    )
    return out.select(*RAW_FEEDBACK.fieldNames())


# Fields that a dirtying pass may blank out: the scalar profile and feedback
# fields, never a location, device, session, purchase field, URL or time.
BLANKABLE = (
    "username", "email", "user_id", "age", "feedback", "recommendation_rank", "would_recommend_to_friend_rank",
    "familiarity", "shared_with_friends", "recommendation_relevance",
)


def _row_key(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def inject_missing_values(df: DataFrame, rate: float = 0.0625, seed: int = 7) -> DataFrame:
    """In about a share ``rate`` of rows, one field chosen evenly from
    ``BLANKABLE`` becomes NULL (half the time), ``N/A`` or ``None`` (a quarter
    each). Other values are unchanged; the row count is unchanged."""
    key = _row_key(df)
    hit = hashed_unit(seed, F.lit("hit"), key) < rate
    field = hashed_int(seed, len(BLANKABLE), F.lit("field"), key)
    kind = hashed_unit(seed, F.lit("kind"), key)
    replacement = F.when(kind < 0.5, F.lit(None).cast("string")).when(kind < 0.75, F.lit("N/A")).otherwise(F.lit("None"))
    return df.withColumns(
        {c: F.when(hit & (field == j), replacement).otherwise(F.col(c).cast("string")) for j, c in enumerate(BLANKABLE)}
    )


def inject_duplicates(df: DataFrame, lo: float = 0.025, hi: float = 0.10, seed: int = 11) -> DataFrame:
    """Every input row plus exact copies of rows drawn with replacement.

    The table's copy share is drawn once in ``[lo, hi]``. Drawing that share of the
    rows with replacement takes each row a Poisson number of times, so each row
    draws its own number of copies. Equal rows are told apart by a
    number, so that each has its own draws, and equal parameters give equal output
    whatever the partitioning.
    """
    draw = int(hashlib.md5(f"{seed}|share".encode()).hexdigest()[:8], 16) % 10_000
    share = lo + (hi - lo) * draw / 10_000.0
    same = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    rows = same.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i"))
    unit = hashed_unit(seed, F.lit("copies"), _row_key(df), F.col("_i"))
    # The inverse of the Poisson distribution at ``unit``, term by term until the
    # terms are below what a draw can tell apart.
    copies, term, below, j = F.lit(0), math.exp(-share), math.exp(-share), 0
    while term > 2.0**-31:
        copies = copies + (unit >= below).cast("int")
        j += 1
        term *= share / j
        below += term
    return rows.select(*df.columns, F.explode(F.sequence(F.lit(0), copies)).alias("_copy")).drop("_copy")

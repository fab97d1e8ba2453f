"""Reports over the feedback star schema.

Each report is a function from DataFrames to a DataFrame: a pruned scan, joins
chosen by adaptive execution, a partial aggregate before the shuffle, a final
aggregate and, where the report is ordered, a sort. NULL group keys form their
own group; ``avg`` and ``sum`` skip NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedigger.functions.expressions import flag_count, round_mean, round_ratio


def _rows() -> F.Column:
    return F.count(F.lit(1)).cast("long")


def _sums(measures: Sequence[str]) -> list[F.Column]:
    """Of each measure the sum (``_sum_<measure>``) and the number of values (``_n_<measure>``)."""
    return [c for m in measures for c in (F.sum(m).cast("long").alias(f"_sum_{m}"), F.count(m).alias(f"_n_{m}"))]


def _session_counts() -> list[F.Column]:
    """Rows, those that purchased and those that added to the wantlist; and of purchases of
    2+ items the rows and the items."""
    several = (F.col("purchased") == 1) & (F.col("n_recs_purchased") > 1)
    return [
        _rows().alias("_rows"),
        flag_count("purchased").alias("_purchased"),
        flag_count("added_to_wantlist").alias("_wantlist"),
        F.count_if(several).alias("_several"),
        F.sum(F.when(several, F.col("n_recs_purchased"))).cast("long").alias("_several_items"),
    ]


def conversion_rates(facts: DataFrame) -> DataFrame:
    """One row: sessions, and how many (and what percentage) purchased or added to
    the wantlist. On an empty table the counts and rates are NULL."""
    return conversion_rates_of(facts.agg(*_session_counts()))


def conversion_rates_of(totals: DataFrame) -> DataFrame:
    agg = totals.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_sessions"),
        F.sum("_purchased").cast("long").alias("purchased_sessions"),
        F.sum("_wantlist").cast("long").alias("added_to_wantlist_sessions"),
    )
    return agg.select(
        "total_sessions",
        "purchased_sessions",
        round_ratio(F.col("purchased_sessions"), F.col("total_sessions")).alias("purchase_rate"),
        "added_to_wantlist_sessions",
        round_ratio(F.col("added_to_wantlist_sessions"), F.col("total_sessions")).alias("added_to_wantlist_rate"),
    )


def multi_item_purchase_sessions(facts: DataFrame) -> DataFrame:
    """Mean items and sessions per (device type, OS) over purchases of 2+ items,
    highest mean first."""
    return multi_item_purchase_sessions_of(facts.groupBy("device_type", "device_os").agg(*_session_counts()))


def multi_item_purchase_sessions_of(totals: DataFrame) -> DataFrame:
    agg = totals.where(F.col("_several") > 0).groupBy("device_type", "device_os").agg(
        (F.sum("_several_items") / F.sum("_several")).alias("avg_items_purchased"),
        F.sum("_several").cast("long").alias("number_of_sessions"),
    )
    return agg.orderBy(
        F.col("avg_items_purchased").desc(), F.col("device_type").asc_nulls_first(), F.col("device_os").asc_nulls_first()
    )


def recommendation_relevance(facts: DataFrame) -> DataFrame:
    """Rows, items purchased, wantlist adds and mean seconds per relevance label."""
    measures = ["n_recs_purchased", "n_recs_added_in_wantlist", "session_duration"]
    return recommendation_relevance_of(facts.groupBy("recommendation_relevance").agg(_rows().alias("_rows"), *_sums(measures)))


def recommendation_relevance_of(totals: DataFrame) -> DataFrame:
    return totals.groupBy("recommendation_relevance").agg(
        F.sum("_rows").cast("long").alias("cnt"),
        _total("n_recs_purchased").alias("total_recs_purchased"),
        _total("n_recs_added_in_wantlist").alias("total_adds_to_wantlist"),
        _mean("session_duration").alias("avg_session_duration"),
    )


def totals_per_key(facts: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: its rows (``_rows``), and of each measure the sum
    (``_sum_<measure>``) and the number of values (``_n_<measure>``). They add up over
    any parts of the facts; the ``_of`` reports below take them from wherever they come.

    Reports join these totals, not the facts, so that a very active account or a
    very popular release is a single row in the join."""
    return facts.where(F.col(key).isNotNull()).groupBy(key).agg(_rows().alias("_rows"), *_sums(measures))


#: Keys and measures of the totals that all six standard reports can be made from.
TOTAL_KEYS = ["device_type", "device_os", "recommendation_relevance", "input_release_id", "user_id"]
TOTAL_MEASURES = [
    "recommendation_rank", "would_recommend_to_friend_rank", "session_duration", "n_clicks", "n_recs_purchased",
    "n_recs_added_in_wantlist", "shared_with_friends",
]


def fact_totals(facts: DataFrame) -> DataFrame:
    """Totals of each batch, in one pass: by device and relevance (``subject`` session), by
    recommended release (release) and by user (user). Rows without a release or a user
    are in the first kind alone."""
    device, release, user = ["batch_id", *TOTAL_KEYS[:3]], ["batch_id", "input_release_id"], ["batch_id", "user_id"]
    subject = F.when(F.grouping("user_id") == 0, "user").when(F.grouping("input_release_id") == 0, "release").otherwise("session")
    sets = [[F.col(c) for c in keys] for keys in (device, release, user)]
    totals = facts.groupingSets(sets, "batch_id", *TOTAL_KEYS).agg(subject.alias("subject"), *_session_counts(), *_sums(TOTAL_MEASURES))
    return totals.where((F.col("subject") == "session") | F.col("input_release_id").isNotNull() | F.col("user_id").isNotNull())


def merge_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The totals of several batches added up, with ``by`` apart for each of its values.
    The result names no batch."""
    keys = [*by, "subject", *TOTAL_KEYS]
    numbers = [c for c in totals.columns if c not in (*keys, "batch_id")]
    return totals.groupBy(*keys).agg(F.lit(None).cast("string").alias("batch_id"), *[F.sum(c).cast("long").alias(c) for c in numbers])


def _total(measure: str) -> F.Column:
    return F.sum(f"_sum_{measure}").cast("long")


def _mean(measure: str) -> F.Column:
    return F.try_divide(F.sum(f"_sum_{measure}"), F.sum(f"_n_{measure}"))


def _rounded_mean(measure: str, divisor: int = 1) -> F.Column:
    return round_mean(F.sum(f"_sum_{measure}"), F.sum(f"_n_{measure}"), divisor)


def stats_release_label(facts: DataFrame, releases: DataFrame) -> DataFrame:
    """Mean ranks and duration, and rows, per record label of the recommended
    release; facts on unknown releases drop out. Most rows first."""
    measures = ["recommendation_rank", "would_recommend_to_friend_rank", "session_duration"]
    return stats_release_label_of(totals_per_key(facts, "input_release_id", measures), releases)


def stats_release_label_of(totals: DataFrame, releases: DataFrame) -> DataFrame:
    measures = ["recommendation_rank", "would_recommend_to_friend_rank", "session_duration"]
    joined = totals.join(
        releases.select(F.col("release_id").alias("input_release_id"), "label_name"), "input_release_id", "inner"
    )
    agg = joined.groupBy("label_name").agg(
        *[_mean(m).alias(f"avg_{m}") for m in measures], F.sum("_rows").cast("long").alias("cnt")
    )
    return agg.orderBy(F.col("cnt").desc(), F.col("label_name").asc_nulls_first())


def with_styles(per_release: DataFrame, releases: DataFrame, bridge: DataFrame, styles: DataFrame) -> DataFrame:
    """Rows with an ``input_release_id`` joined to that release's styles: one row per
    input row, catalog row of the release and style of it."""
    rel = releases.select(F.col("release_id").alias("input_release_id"))
    linked = bridge.join(styles, "style_id", "inner").select(F.col("release_id").alias("input_release_id"), "style")
    return per_release.join(rel, "input_release_id", "inner").join(linked, "input_release_id", "inner")


def stats_release_style(facts: DataFrame, releases: DataFrame, bridge: DataFrame, styles: DataFrame) -> DataFrame:
    """Rows and means per style of the recommended release; only the first mean is
    rounded. Most rows first."""
    measures = ["recommendation_rank", "would_recommend_to_friend_rank", "n_recs_purchased", "n_recs_added_in_wantlist"]
    return stats_release_style_of(totals_per_key(facts, "input_release_id", measures), releases, bridge, styles)


def stats_release_style_of(totals: DataFrame, releases: DataFrame, bridge: DataFrame, styles: DataFrame) -> DataFrame:
    joined = with_styles(totals, releases, bridge, styles)
    agg = joined.groupBy("style").agg(
        F.sum("_rows").cast("long").alias("cnt"),
        _rounded_mean("recommendation_rank").alias("avg_recommendation_rank"),
        _mean("would_recommend_to_friend_rank").alias("avg_recommend_to_friend_rank"),
        _mean("n_recs_purchased").alias("average_recs_purchased"),
        _mean("n_recs_added_in_wantlist").alias("average_recs_added_in_wantlist"),
    )
    return agg.orderBy(F.col("cnt").desc(), F.col("style").asc_nulls_first())


def stats_user_city_country(facts: DataFrame, users: DataFrame, friend_rank_divisor: int = 1) -> DataFrame:
    """Per user's current country and city: rounded means of both ranks, clicks and
    minutes; sums of purchases, wantlist adds and shares."""
    return stats_user_city_country_of(totals_per_key(facts, "user_id", TOTAL_MEASURES), users, friend_rank_divisor)


def stats_user_city_country_of(totals: DataFrame, users: DataFrame, friend_rank_divisor: int = 1) -> DataFrame:
    joined = totals.join(
        users.select("user_id", F.col("country").alias("user_country"), F.col("city").alias("user_city")),
        "user_id",
        "inner",
    )
    return joined.groupBy("user_country", "user_city").agg(
        _rounded_mean("recommendation_rank").alias("avg_recommendation_rank"),
        _rounded_mean("would_recommend_to_friend_rank", friend_rank_divisor).alias("avg_would_recommend_to_friend_rank"),
        _rounded_mean("n_clicks").alias("avg_links_clicked"),
        _rounded_mean("session_duration", 60).alias("avg_session_duration_minutes"),
        _total("n_recs_purchased").alias("n_recs_purchased"),
        _total("n_recs_added_in_wantlist").alias("n_recs_added_in_wantlist"),
        _total("shared_with_friends").alias("shared_with_friends_count"),
    )


def facts_on_calendar(facts: DataFrame, calendar: DataFrame, *cols: str) -> DataFrame:
    """Facts joined to the calendar on ``date_id``; the calendar is a few hundred
    rows, so this is a broadcast hash join with no shuffle of the facts."""
    return facts.join(F.broadcast(calendar.select("date_id", *cols)), "date_id", "inner")


def daily_conversion(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sessions, active users and purchase and wantlist rates per calendar date."""
    joined = facts_on_calendar(facts, calendar, "date")
    agg = joined.groupBy("date").agg(
        _rows().alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        flag_count("purchased").alias("purchased_sessions"),
        flag_count("added_to_wantlist").alias("wantlist_sessions"),
    )
    return agg.select(
        "date",
        "sessions",
        "users",
        "purchased_sessions",
        round_ratio(F.col("purchased_sessions"), F.col("sessions")).alias("purchase_rate"),
        "wantlist_sessions",
        round_ratio(F.col("wantlist_sessions"), F.col("sessions")).alias("wantlist_rate"),
    )


def conversion_by_weekday_weekend(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Purchase and wantlist rates and mean duration on weekend days versus others."""
    joined = facts_on_calendar(facts, calendar, "is_weekend")
    agg = joined.groupBy("is_weekend").agg(
        _rows().alias("sessions"),
        flag_count("purchased").alias("_p"),
        flag_count("added_to_wantlist").alias("_w"),
        F.avg("session_duration").alias("avg_session_duration"),
    )
    return agg.select(
        "is_weekend",
        "sessions",
        round_ratio(F.col("_p"), F.col("sessions")).alias("purchase_rate"),
        round_ratio(F.col("_w"), F.col("sessions")).alias("wantlist_rate"),
        "avg_session_duration",
    )


def conversion_by_device(facts: DataFrame) -> DataFrame:
    """Purchase and wantlist rates per device type, OS and browser."""
    agg = facts.groupBy("device_type", "device_os", "device_browser").agg(
        _rows().alias("sessions"),
        flag_count("purchased").alias("_p"),
        flag_count("added_to_wantlist").alias("_w"),
        F.avg(F.when(F.col("purchased") == 1, F.col("n_recs_purchased"))).alias("avg_items_purchased"),
    )
    return agg.select(
        "device_type",
        "device_os",
        "device_browser",
        "sessions",
        round_ratio(F.col("_p"), F.col("sessions")).alias("purchase_rate"),
        round_ratio(F.col("_w"), F.col("sessions")).alias("wantlist_rate"),
        "avg_items_purchased",
    )


def conversion_rollup_by_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sessions and purchases by (year, quarter, month) with subtotals per quarter
    and year and a grand total (``level`` counts the fixed parts)."""
    joined = facts_on_calendar(facts, calendar, "year", "quarter", "month")
    agg = joined.rollup("year", "quarter", "month").agg(
        _rows().alias("sessions"),
        flag_count("purchased").alias("purchased_sessions"),
        F.sum("n_recs_purchased").cast("long").alias("items_purchased"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    parts = agg.where(F.col("_gid") != 7).select(
        level.alias("level"), "year", "quarter", "month", "sessions", "purchased_sessions", "items_purchased"
    )
    # The grand total comes from the yearly subtotals (a handful of rows), so it
    # exists with zero sessions even when no fact joins the calendar.
    years = parts.where(F.col("level") == 1)
    total = years.agg(
        F.lit(0).alias("level"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("quarter"),
        F.lit(None).cast("int").alias("month"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.sum("purchased_sessions"), F.lit(0)).cast("long").alias("purchased_sessions"),
        F.sum("items_purchased").cast("long").alias("items_purchased"),
    )
    return parts.unionByName(total)


def orphan_release_feedback(facts: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Feedback on releases the catalog lacks: rows, users and date range per id."""
    known = raw_catalog.select(F.col("release_id").alias("input_release_id"))
    orphans = facts.where(F.col("input_release_id").isNotNull()).join(known, "input_release_id", "left_anti")
    return orphans.groupBy("input_release_id").agg(
        _rows().alias("n_facts"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"),
    )


def feedback_wide(facts: DataFrame, calendar: DataFrame, users: DataFrame, releases: DataFrame) -> DataFrame:
    """Every fact with its calendar date, user place and release attributes."""
    cal = F.broadcast(calendar.select("date_id", "date", "is_weekend"))
    usr = users.select("user_id", F.col("country").alias("user_country"), F.col("city").alias("user_city"))
    rel = releases.select(
        F.col("release_id").alias("input_release_id"), "release_title", "label_name", "release_year"
    )
    f = facts.select(
        "feedback_id", "date_id", "user_id", "input_release_id", "feedback", "recommendation_rank",
        "purchased", "n_recs_purchased",
    )
    joined = f.join(cal, "date_id", "left").join(usr, "user_id", "left").join(rel, "input_release_id", "left")
    return joined.select(
        "feedback_id", "date", "is_weekend", "user_id", "user_country", "user_city", "input_release_id",
        "release_title", "label_name", "release_year", "feedback", "recommendation_rank", "purchased",
        "n_recs_purchased",
    )


def user_activity_summary(facts: DataFrame) -> DataFrame:
    """One behaviour profile per user."""
    return facts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        _rows().alias("sessions"),
        flag_count("purchased").alias("purchase_sessions"),
        flag_count("added_to_wantlist").alias("wantlist_sessions"),
        F.coalesce(F.sum("n_recs_purchased"), F.lit(0)).cast("long").alias("items_purchased"),
        F.avg("recommendation_rank").alias("avg_recommendation_rank"),
        F.count_distinct("input_release_id").alias("n_releases"),
        F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"),
    )


def release_feedback_summary(facts: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Per recommended release: volume, likes, dislikes, mean rank, items bought and
    whether the catalog knows it."""
    agg = facts.where(F.col("input_release_id").isNotNull()).groupBy("input_release_id").agg(
        _rows().alias("n_facts"),
        F.count_distinct("user_id").alias("n_users"),
        F.sum(F.col("feedback").isin("like", "strong like").cast("int")).cast("long").alias("likes"),
        F.sum(F.col("feedback").isin("dislike", "strong dislike").cast("int")).cast("long").alias("dislikes"),
        F.avg("recommendation_rank").alias("avg_recommendation_rank"),
        F.coalesce(F.sum("n_recs_purchased"), F.lit(0)).cast("long").alias("items_purchased"),
    )
    known = raw_catalog.select(F.col("release_id").alias("input_release_id")).distinct().withColumn("_k", F.lit(True))
    joined = agg.join(known, "input_release_id", "left")
    return joined.select(
        "input_release_id", "n_facts", "n_users", F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
        F.coalesce("dislikes", F.lit(0)).cast("long").alias("dislikes"), "avg_recommendation_rank",
        "items_purchased", F.coalesce("_k", F.lit(False)).alias("in_catalog"),
    )


def top_releases_by_purchases(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` releases whose recommendations sold the most items.

    Per-release totals are aggregated in parallel; the top ``k`` is then taken
    with a limit after a sort, which Spark runs as a per-partition top-k and a
    final merge of at most ``k`` rows per partition.
    """
    per = facts.where(F.col("input_release_id").isNotNull()).groupBy("input_release_id").agg(
        F.coalesce(F.sum("n_recs_purchased"), F.lit(0)).cast("long").alias("items_purchased"),
        flag_count("purchased").alias("purchase_sessions"),
    ).where(F.col("items_purchased") > 0)
    order = [F.col("items_purchased").desc(), F.col("purchase_sessions").desc(), F.col("input_release_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "input_release_id",
        "items_purchased",
        "purchase_sessions",
    )


def top_style_per_country(
    facts: DataFrame, users: DataFrame, releases: DataFrame, bridge: DataFrame, styles: DataFrame
) -> DataFrame:
    """Per user country, the style with the most joined feedback rows and its share."""
    usr = users.select("user_id", F.col("country").alias("user_country"))
    per_pair = facts.where(F.col("user_id").isNotNull() & F.col("input_release_id").isNotNull()).groupBy(
        "user_id", "input_release_id"
    ).agg(_rows().alias("_rows"))
    per_release = per_pair.join(usr, "user_id", "inner").groupBy("user_country", "input_release_id").agg(
        F.sum("_rows").alias("_rows")
    )
    joined = with_styles(per_release, releases, bridge, styles)
    per = joined.groupBy("user_country", "style").agg(F.sum("_rows").cast("long").alias("n_feedback"))
    best = per.groupBy("user_country").agg(
        F.sum("n_feedback").alias("_total"),
        F.min(F.struct((-F.col("n_feedback")).alias("neg_n"), F.col("style"))).alias("_best"),
    )
    return best.select(
        "user_country",
        F.col("_best.style").alias("style"),
        (-F.col("_best.neg_n")).cast("long").alias("n_feedback"),
        ((-F.col("_best.neg_n")) / F.col("_total")).alias("share"),
    )


def feedback_mix_by_relevance(facts: DataFrame) -> DataFrame:
    """How feedback labels split within each relevance setting."""
    per = facts.groupBy("recommendation_relevance", "feedback").agg(_rows().alias("n"))
    total = F.sum("n").over(Window.partitionBy("recommendation_relevance"))
    return per.select("recommendation_relevance", "feedback", "n", (F.col("n") / total).alias("share"))


def session_length_buckets(facts: DataFrame) -> DataFrame:
    """Sessions, mean clicks and purchase rate per whole minute of session length."""
    minute = F.floor(F.col("session_duration") / 60).cast("long")
    agg = facts.groupBy(minute.alias("minute")).agg(
        _rows().alias("sessions"), F.avg("n_clicks").alias("avg_clicks"), flag_count("purchased").alias("_p")
    )
    return agg.select("minute", "sessions", "avg_clicks", round_ratio(F.col("_p"), F.col("sessions")).alias("purchase_rate"))


def familiarity_effect(facts: DataFrame) -> DataFrame:
    """New versus known recommendations: ranks, share rate and purchase rate."""
    agg = facts.groupBy("familiarity").agg(
        _rows().alias("sessions"),
        flag_count("purchased").alias("_p"),
        flag_count("shared_with_friends").alias("_s"),
        F.avg("recommendation_rank").alias("avg_recommendation_rank"),
        F.avg("would_recommend_to_friend_rank").alias("avg_friend_rank"),
    )
    return agg.select(
        "familiarity",
        "sessions",
        round_ratio(F.col("_p"), F.col("sessions")).alias("purchase_rate"),
        round_ratio(F.col("_s"), F.col("sessions")).alias("share_rate"),
        "avg_recommendation_rank",
        "avg_friend_rank",
    )


def returning_users_by_day(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per date, active users split into first-time and returning ones."""
    active = facts_on_calendar(facts.where(F.col("user_id").isNotNull()), calendar, "date").select(
        "user_id", "date"
    ).distinct()
    first = active.groupBy("user_id").agg(F.min("date").alias("_first"))
    joined = active.join(first, "user_id", "inner")
    agg = joined.groupBy("date").agg(
        _rows().alias("active_users"), F.sum((F.col("date") == F.col("_first")).cast("int")).cast("long").alias("new_users")
    )
    return agg.select("date", "active_users", "new_users", (F.col("active_users") - F.col("new_users")).alias("returning_users"))


def weekly_retention_cohorts(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Users per (cohort week of first activity, weeks since), with cohort sizes."""
    joined = facts_on_calendar(facts.where(F.col("user_id").isNotNull()), calendar, "date")
    weeks = joined.select("user_id", F.date_trunc("week", F.col("date")).cast("date").alias("week")).distinct()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sized = cohort.groupBy("cohort_week").agg(_rows().alias("cohort_size"))
    active = weeks.join(cohort, "user_id", "inner").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"), "user_id"
    )
    per = active.groupBy("cohort_week", "week_offset").agg(_rows().alias("users"))
    return per.join(sized, "cohort_week", "inner").select("cohort_week", "week_offset", "users", "cohort_size")


def user_style_taste(facts: DataFrame, bridge: DataFrame, styles: DataFrame) -> DataFrame:
    """Per user and style: likes, their share of the user's likes, and the lift: that
    share over the style's share of all likes."""
    liked = facts.where(F.col("feedback").isin("like", "strong like") & F.col("user_id").isNotNull())
    per_release = liked.groupBy("user_id", F.col("input_release_id").alias("release_id")).agg(_rows().alias("_rows"))
    likes = per_release.join(bridge, "release_id", "inner").groupBy("user_id", "style_id").agg(F.sum("_rows").alias("likes"))
    # One row per style: the vocabulary is small enough to sum in one task.
    overall = likes.groupBy("style_id").agg(F.sum("likes").alias("_n")).select(
        "style_id", (F.col("_n") / F.sum("_n").over(Window.partitionBy())).alias("_overall")
    )
    share = F.col("likes") / F.sum("likes").over(Window.partitionBy("user_id"))
    shares = likes.withColumn("share", share).join(overall, "style_id", "inner").join(styles, "style_id", "inner")
    return shares.select("user_id", "style", "likes", "share", (F.col("share") / F.col("_overall")).alias("lift"))


def batch_anomaly_report(staged: DataFrame, window: int = 14, limit: float = 3.0) -> DataFrame:
    """Per batch and measure, the value beside its mean and standard deviation over the
    ``window`` batches before, and whether it lies more than ``limit`` deviations off.
    With fewer batches before it, a batch has no baseline and is no outlier."""
    events = F.count(F.lit(1)).cast("double")
    per_batch = staged.groupBy("batch_id").agg(
        events.alias("events"),
        (F.count_if(F.col("user_id").isNull()) / events).alias("no_user_share"),
        (F.count_if(F.col("interaction_timestamp").isNull()) / events).alias("no_time_share"),
        (flag_count("purchased") / events).alias("purchase_share"),
    )
    values = per_batch.unpivot("batch_id", ["events", "no_user_share", "no_time_share", "purchase_share"], "measure", "value")
    before = Window.partitionBy("measure").orderBy("batch_id").rowsBetween(-window, -1)
    whole = F.count(F.lit(1)).over(before) == window
    framed = values.withColumns({
        "mean": F.when(whole, F.avg("value").over(before)), "deviation": F.when(whole, F.stddev_samp("value").over(before)),
    })
    off = F.abs(F.col("value") - F.col("mean")) > limit * F.col("deviation")
    return framed.withColumn("is_outlier", F.coalesce(off, F.lit(False)))

"""Runnable jobs: each takes a Spark session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that write (staging, facts, snapshots, published dimensions) write under a
new folder in the session's shared scratch root (``spark.checkpoint.dir``) and
return what they read back, so a result always reflects what was stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cratedigger.functions.expressions import (
    flag_count,
    parse_event_time,
    release_id_from_url,
    uint,
)
from cratedigger.operators import graph, models, reports, similarity
from cratedigger.operators.cleaning import (
    clean_feedback,
    dedup_events,
    nullify_sentinels,
    parse_event_times,
    rename_raw_columns,
    title_case,
    yes_no_flags,
)
from cratedigger.operators.dimensions import (
    date_dim,
    release_meta_dim,
    release_meta_with_styles,
    release_styles_bridge,
    styles_dim,
)
from cratedigger.operators.identity import extend_history, first_profiles, profile_history, recover_users
from cratedigger.operators.loading import latest_profiles, user_interaction_span
from cratedigger.operators.synthetic import inject_duplicates, inject_missing_values, synthesize_feedback
from cratedigger.plans.erasure import erase_users, plain_email
from cratedigger.plans.pipelines import (
    Warehouse,
    build_catalog,
    load_all_feedback,
    load_batches,
    stage_batches,
    withdraw_batches,
)
from cratedigger.plans.warehouse_reports import check_star_schema, publish_reports, report_changes
from cratedigger.schemas import (
    FEEDBACK_FACT,
    RAW_FEEDBACK_LOGS,
    RAW_RELEASE,
    RELEASE_META,
    STAGED_COLUMNS,
    STAGED_FEEDBACK,
    USER_DIM,
)
from cratedigger.sources.landed_files import read_feedback_json
from cratedigger.sources.storage import (
    SnapshotTable,
    infer_schema,
    load_files_by_name,
    new_run_dir,
    read_table,
    scratch_root,
    write_feedback_json,
)


def utc(spark: SparkSession) -> SparkSession:
    """Event times and date keys are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# --------------------------------------------------------------------------- inputs


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw logs as stored."""
    return read_table(utc(spark), data_dir, "feedback_logs", RAW_FEEDBACK_LOGS)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_catalog", RAW_RELEASE)


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = FEEDBACK_FACT.fieldNames()[:-1]
    return read_table(spark, data_dir, "fact_history").select(*schema)


def user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_snapshot").select(*USER_DIM.fieldNames())


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_feedback(raw_logs(spark, data_dir))


def latest_batch(raw: DataFrame) -> str | None:
    return raw.agg(F.max("batch_id")).first()[0]


def new_warehouse(spark: SparkSession, data_dir: str, name: str = "warehouse") -> Warehouse:
    """A fresh warehouse seeded with the fact rows and users loaded so far."""
    wh = Warehouse(spark, new_run_dir(spark, name))
    wh.ensure_tables(fact_history(spark, data_dir), user_snapshot(spark, data_dir))
    return wh


# --------------------------------------------------------------------------- cleaning and loading


def clean_feedback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw logs cleaned and deduplicated per batch into the staged layout."""
    return cleaned(spark, data_dir)


def stage_feedback_batch_job(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Stage one hour batch (default: the latest) and return its staged rows."""
    raw = raw_logs(spark, data_dir)
    batch_id = batch_id or latest_batch(raw)
    wh = Warehouse(spark, new_run_dir(spark, "staging"))
    if batch_id is None:
        return spark.createDataFrame([], STAGED_FEEDBACK)
    return stage_batches(wh, raw, [batch_id])


def load_feedback_batch_job(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Load one hour batch (default: the latest) onto the fact history; return the
    fact rows appended for it."""
    raw = raw_logs(spark, data_dir)
    batch_id = batch_id or latest_batch(raw)
    wh = new_warehouse(spark, data_dir)
    load_batches(wh, raw, [batch_id])
    return wh.read_facts([batch_id])


def load_all_feedback_job(spark: SparkSession, data_dir: str, chunk_size: int = 512) -> DataFrame:
    """Backfill every batch onto the fact history; return the whole fact table."""
    wh = new_warehouse(spark, data_dir)
    return load_all_feedback(wh, raw_logs(spark, data_dir), chunk_size)


def refresh_user_dim_job(spark: SparkSession, data_dir: str, chunk_size: int = 512) -> DataFrame:
    """Backfill every batch and return the user dimension left behind."""
    wh = new_warehouse(spark, data_dir)
    load_all_feedback(wh, raw_logs(spark, data_dir), chunk_size)
    return wh.read_users()


def upsert_user_dim_job(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Load one batch (default: the latest) and return the upserted user dimension."""
    raw = raw_logs(spark, data_dir)
    batch_id = batch_id or latest_batch(raw)
    wh = new_warehouse(spark, data_dir)
    load_batches(wh, raw, [batch_id])
    return wh.read_users()


def build_release_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four static dimensions; return each table's row count."""
    wh = Warehouse(spark, new_run_dir(spark, "catalog"))
    return build_catalog(spark, catalog(spark, data_dir), wh)


def infer_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions, names and types of the stored logs dataset."""
    return infer_schema(spark, f"{data_dir}/feedback_logs.parquet")


def batch_file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, raw rows and first and last file name per hour folder."""
    raw = raw_logs(spark, data_dir)
    return raw.groupBy("batch_id").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )


def load_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load staged files into the staging schema by case-insensitive column
    name. The files hold the raw text of ages and ranks under upper-case names, so
    rows whose text is no number can't be typed: they are written to their own
    rejects table, beside a report on each file. The loaded rows are returned."""
    raw = raw_logs(spark, data_dir)
    run = new_run_dir(spark, "bulk-load")
    text = title_case(nullify_sentinels(rename_raw_columns(raw)))
    staged = dedup_events(parse_event_times(yes_no_flags(text, assume_stripped=True)).select(*STAGED_COLUMNS))
    staged.toDF(*[c.upper() for c in staged.columns]).write.parquet(f"{run}/staged_files")
    loaded, rejected, files = load_files_by_name(spark, f"{run}/staged_files", STAGED_FEEDBACK)
    rejected.write.parquet(f"{run}/rejected")
    files.write.parquet(f"{run}/files")
    return loaded


# --------------------------------------------------------------------------- catalog


def release_meta_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_meta_dim(catalog(spark, data_dir))


def styles_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return styles_dim(catalog(spark, data_dir))


def release_styles_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = catalog(spark, data_dir)
    return release_styles_bridge(raw, styles_dim(raw))


def release_id_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known release ids, the draw list for simulation and lookups."""
    return catalog(spark, data_dir).select("release_id").where(F.col("release_id").isNotNull()).distinct()


def catalog_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per published release column before and after cleaning.

    The raw NULL flags ride through the cleaning projection as boolean columns
    (cleaning touches only text and numbers), so one scan counts both sides.
    """
    raw = catalog(spark, data_dir)
    cols = release_meta_dim(raw).columns
    flagged = raw.select("*", *[F.col(c).isNull().alias(f"raw__{c}") for c in cols])
    clean = release_meta_with_styles(flagged)
    sums = clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(F.col(f"raw__{c}").cast("long")).alias(f"raw__{c}") for c in cols],
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"clean__{c}") for c in cols],
    )
    stack = ", ".join(f"'{c}', `raw__{c}`, `clean__{c}`" for c in cols)
    long = sums.select("n_rows", F.expr(f"stack({len(cols)}, {stack}) as (column_name, n_null_raw, n_null_clean)"))
    raw_n = F.coalesce("n_null_raw", F.lit(0)).cast("long")
    clean_n = F.coalesce("n_null_clean", F.lit(0)).cast("long")
    return long.select(
        "column_name",
        F.col("n_rows").cast("long").alias("n_rows"),
        raw_n.alias("n_null_raw"),
        clean_n.alias("n_null_clean"),
        (clean_n - raw_n).alias("n_nulled"),
    )


def duplicate_releases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases listed more than once, and whether their listings disagree."""
    raw = catalog(spark, data_dir)
    cols = raw.columns
    per_version = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("release_id")
        .agg(F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_versions"))
        .where(F.col("n_rows") >= 2)
        .withColumn("conflicting", F.col("n_versions") > 1)
    )


def style_cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases shared by each pair of styles.

    The pairs come from a self-join of the bridge on release_id: each release
    pairs only its own styles, so the work is the sum over releases of their
    style count squared, not the square of the vocabulary.
    """
    raw = catalog(spark, data_dir)
    styles = styles_dim(raw)
    links = release_styles_bridge(raw, styles).join(styles, "style_id").select("release_id", "style")
    a = links.select("release_id", F.col("style").alias("style_a"))
    b = links.select("release_id", F.col("style").alias("style_b"))
    pairs = a.join(b, "release_id").where(F.col("style_a") < F.col("style_b"))
    return pairs.groupBy("style_a", "style_b").agg(F.count_distinct("release_id").alias("n_releases"))


def label_catalog_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases, demand and rating per record label."""
    rel = release_meta_dim(catalog(spark, data_dir))
    return rel.groupBy("label_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("release_id").alias("n_releases"),
        F.sum("have").alias("total_have"),
        F.sum("want").alias("total_want"),
        F.avg("avg_rating").alias("avg_rating"),
        F.min("release_year").alias("earliest_year"),
        F.max("release_year").alias("latest_year"),
    )


def releases_by_decade_style_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct releases per (decade, style)."""
    raw = catalog(spark, data_dir)
    styles = styles_dim(raw)
    bridge = release_styles_bridge(raw, styles)
    rel = release_meta_dim(raw).select("release_id", "release_year")
    joined = rel.join(bridge, "release_id").join(styles, "style_id")
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int")
    return joined.groupBy(decade.alias("decade"), "style").agg(F.count_distinct("release_id").alias("n_releases"))


# --------------------------------------------------------------------------- fact reports


def conversion_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_rates(fact_history(spark, data_dir))


def multi_item_purchase_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.multi_item_purchase_sessions(fact_history(spark, data_dir))


def recommendation_relevance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recommendation_relevance(fact_history(spark, data_dir))


def stats_release_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stats_release_label(fact_history(spark, data_dir), release_meta_dim(catalog(spark, data_dir)))


def stats_release_style_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = catalog(spark, data_dir)
    styles = styles_dim(raw)
    return reports.stats_release_style(
        fact_history(spark, data_dir), release_meta_dim(raw), release_styles_bridge(raw, styles), styles
    )


def stats_user_city_country_job(spark: SparkSession, data_dir: str, friend_rank_divisor: int = 1) -> DataFrame:
    return reports.stats_user_city_country(
        fact_history(spark, data_dir), user_snapshot(spark, data_dir), friend_rank_divisor
    )


def daily_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_conversion(fact_history(spark, data_dir), date_dim(spark))


def conversion_by_weekday_weekend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_by_weekday_weekend(fact_history(spark, data_dir), date_dim(spark))


def conversion_by_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_by_device(fact_history(spark, data_dir))


def conversion_rollup_by_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conversion_rollup_by_calendar(fact_history(spark, data_dir), date_dim(spark))


def user_interaction_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_interaction_span(fact_history(spark, data_dir), date_dim(spark))


def orphan_release_feedback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orphan_release_feedback(fact_history(spark, data_dir), catalog(spark, data_dir))


def feedback_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feedback_wide(
        fact_history(spark, data_dir), date_dim(spark), user_snapshot(spark, data_dir),
        release_meta_dim(catalog(spark, data_dir)),
    )


def user_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_activity_summary(fact_history(spark, data_dir))


def release_feedback_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.release_feedback_summary(fact_history(spark, data_dir), catalog(spark, data_dir))


def top_releases_by_purchases_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_releases_by_purchases(fact_history(spark, data_dir), k)


def top_style_per_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = catalog(spark, data_dir)
    styles = styles_dim(raw)
    return reports.top_style_per_country(
        fact_history(spark, data_dir), user_snapshot(spark, data_dir), release_meta_dim(raw),
        release_styles_bridge(raw, styles), styles,
    )


def feedback_mix_by_relevance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feedback_mix_by_relevance(fact_history(spark, data_dir))


def session_length_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_length_buckets(fact_history(spark, data_dir))


def familiarity_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.familiarity_effect(fact_history(spark, data_dir))


def returning_users_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.returning_users_by_day(fact_history(spark, data_dir), date_dim(spark))


def weekly_retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_retention_cohorts(fact_history(spark, data_dir), date_dim(spark))


def user_style_taste_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the styles they like, and how much more than users do on the whole."""
    raw = catalog(spark, data_dir)
    styles = styles_dim(raw)
    return reports.user_style_taste(fact_history(spark, data_dir), release_styles_bridge(raw, styles), styles)


# --------------------------------------------------------------------------- loaded warehouse


def _loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A new warehouse with the catalog published and every batch loaded."""
    wh = new_warehouse(spark, data_dir)
    build_catalog(spark, catalog(spark, data_dir), wh)
    load_all_feedback(wh, raw_logs(spark, data_dir))
    return wh


def check_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything, then count the rows that break what reports rely on."""
    wh = _loaded_warehouse(spark, data_dir)
    releases = wh.published("release_meta_dim", RELEASE_META).read()
    return check_star_schema(wh.read_facts(), wh.read_users(), releases, wh.calendar)


def publish_feedback_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw logs and catalog to the six standard reports, each its own table."""
    return publish_reports(_loaded_warehouse(spark, data_dir))


def report_changes_after_load_job(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Load all batches before ``batch_id`` (default: the latest) and publish the reports, then
    load that batch, bring the reports up to date from its facts alone, and return the
    figures that changed."""
    wh, raw = new_warehouse(spark, data_dir), raw_logs(spark, data_dir)
    build_catalog(spark, catalog(spark, data_dir), wh)
    batch_id = batch_id or latest_batch(raw)
    load_all_feedback(wh, raw.where(F.col("batch_id") < batch_id))
    old = publish_reports(wh)
    wh.fold()
    load_batches(wh, raw, [batch_id] if batch_id else [])
    return report_changes(old, publish_reports(wh))


# --------------------------------------------------------------------------- users


def recover_missing_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all staged events with lost user ids filled in; return those that had lost
    theirs, with the user found."""
    path = f"{new_run_dir(spark, 'recovered')}/feedback_stg"
    recover_users(cleaned(spark, data_dir), user_snapshot(spark, data_dir)).write.partitionBy("batch_id").parquet(path)
    rows = spark.read.schema(StructType([*STAGED_FEEDBACK.fields, StructField("matched_by", StringType())])).parquet(path).where(F.col("matched_by").isNotNull())
    return rows.select(
        "batch_id", "session_id", "interaction_timestamp", "email", F.col("user_id").alias("found_user_id"), "matched_by"
    )


def user_dim_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user's profile with the batches it was valid for, written as
    a table that ``extend_history`` carries on with later batches."""
    history = profile_history(first_profiles(user_snapshot(spark, data_dir)))
    table = SnapshotTable(spark, f"{new_run_dir(spark, 'history')}/user_dim_history", history.schema)
    table.write(extend_history(history, cleaned(spark, data_dir)))
    return table.read()


def withdraw_batches_job(spark: SparkSession, data_dir: str, batch_ids: Sequence[str] | None = None) -> DataFrame:
    """Take faulty batches (default: those of hour 12 on the 15th of a month) back out of a
    loaded warehouse, and show what that did to each user in them."""
    wh, raw = new_warehouse(spark, data_dir), raw_logs(spark, data_dir)
    load_all_feedback(wh, raw)
    chosen = [b for b in sorted(wh.finished_loads()) if b.endswith("1512")] if batch_ids is None else list(batch_ids)
    last, staged, facts = wh.next_load() - 1, wh.read_staged(chosen), wh.read_facts(chosen)
    withdraw_batches(wh, chosen)

    def versions(users: DataFrame, name: str) -> DataFrame:
        rows = F.sort_array(F.collect_list(F.struct(*USER_DIM.fieldNames())))
        return users.where("user_id is not null").groupBy("user_id").agg(rows.alias(name), F.max("latest_interaction_date").alias(f"{name}_date"))

    withdrawn = facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("withdrawn_facts"))
    users = staged.select("user_id").where("user_id is not null").distinct().join(withdrawn, "user_id", "left")
    users = users.join(versions(wh.read_users(as_of=last), "before"), "user_id", "left").join(versions(wh.read_users(), "after"), "user_id", "left")
    outcome = F.when(F.col("after").isNull(), "removed").when(F.col("after") != F.col("before"), "reverted").otherwise("unchanged")
    return users.select(
        "user_id", F.coalesce("withdrawn_facts", F.lit(0)).alias("withdrawn_facts"), outcome.alias("outcome"), F.col("after_date").alias("latest_interaction_date")
    )


def erase_users_job(spark: SparkSession, data_dir: str, mail_domain: str = "@letters.test") -> DataFrame:
    """Erase every user with an email at ``mail_domain`` from a loaded warehouse, and count
    what each table lost."""
    wh = new_warehouse(spark, data_dir)
    load_all_feedback(wh, raw_logs(spark, data_dir))
    rows = wh.read_staged().select("user_id", "email").unionByName(user_snapshot(spark, data_dir).select("user_id", "email"))
    return erase_users(wh, rows.where(plain_email(F.col("email")).endswith(mail_domain)))


# --------------------------------------------------------------------------- log audits


def batch_anomaly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches whose volume, gaps or purchase rate stray from those just before them."""
    return reports.batch_anomaly_report(cleaned(spark, data_dir))


# The 20 text fields of the raw logs that a quality profile covers.
PROFILED_FIELDS = (
    "username", "email", "user_id", "location_country", "location_city", "device_type", "device_os",
    "device_browser", "age", "feedback", "input_url", "recommendation_rank", "would_recommend_to_friend_rank",
    "session_id", "purchased_status", "added_to_wantlist_status", "familiarity", "shared_with_friends",
    "recommendation_relevance", "interaction_timestamp",
)


def _unusable(field: str) -> Column:
    """True when cleaning drops a stripped value of ``field`` that is no sentinel."""
    if field in ("age", "recommendation_rank", "would_recommend_to_friend_rank"):
        return uint(field, assume_stripped=True).isNull()
    if field in ("shared_with_friends", "purchased_status", "added_to_wantlist_status"):
        return ~F.lower(field).isin("yes", "no")
    if field == "interaction_timestamp":
        return parse_event_time(field).isNull()
    return F.lit(False)


def feedback_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw text field: NULLs, sentinel text and values cleaning cannot use,
    counted over all raw rows in a single scan. Each value is stripped and judged once;
    the counts then read its verdict."""
    raw = raw_logs(spark, data_dir).select(*PROFILED_FIELDS, *[F.col(f).isNull().alias(f"{f}__null") for f in PROFILED_FIELDS])
    verdicts = nullify_sentinels(raw).select(
        *[F.when(F.col(f"{f}__null"), 1).when(F.col(f).isNull(), 2).when(_unusable(f), 3).otherwise(0).alias(f) for f in PROFILED_FIELDS]
    )
    kinds = {"null": 1, "sentinel": 2, "invalid": 3}
    sums = verdicts.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(f) == v).alias(f"{f}__{k}") for f in PROFILED_FIELDS for k, v in kinds.items()])
    stack = ", ".join(f"'{f}', `{f}__null`, `{f}__sentinel`, `{f}__invalid`" for f in PROFILED_FIELDS)
    long = sums.select("n_rows", F.expr(f"stack({len(PROFILED_FIELDS)}, {stack}) as (field, n_null, n_sentinel, n_invalid)"))
    return long.select(
        "field",
        F.col("n_rows").cast("long").alias("n_rows"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_null", "n_sentinel", "n_invalid")],
    )


def quarantine_reasons(staged: DataFrame) -> F.Column:
    """Reasons a staged event cannot be used fully by the fact load, in order."""
    checks = [
        ("no_user", F.col("user_id").isNull()),
        ("bad_timestamp", F.col("interaction_timestamp").isNull()),
        ("bad_release", release_id_from_url("input_url").isNull()),
        (
            "bad_rank",
            F.col("recommendation_rank").isNull()
            | F.col("would_recommend_to_friend_rank").isNull()
            | (F.col("recommendation_rank") > 5)
            | (F.col("would_recommend_to_friend_rank") > 5),
        ),
        (
            "bad_flag",
            F.col("purchased").isNull() | F.col("added_to_wantlist").isNull() | F.col("shared_with_friends").isNull(),
        ),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def quarantine_bad_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged events the fact load cannot use fully, with reasons, written to
    their own table partitioned by batch."""
    staged = cleaned(spark, data_dir)
    flagged = staged.select(
        "batch_id", "session_id", "user_id", "interaction_timestamp", "email", quarantine_reasons(staged).alias("reasons")
    ).where(F.size("reasons") > 0)
    path = f"{new_run_dir(spark, 'quarantine')}/feedback_quarantine"
    flagged.write.mode("overwrite").partitionBy("batch_id").parquet(path)
    return spark.read.schema(
        "session_id string, user_id string, interaction_timestamp timestamp, email string, "
        "reasons array<string>, batch_id string"
    ).parquet(path).select("batch_id", "session_id", "user_id", "interaction_timestamp", "email", "reasons")


def duplicate_events_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: raw rows, exact copies, staged rows and redelivered events."""
    raw = raw_logs(spark, data_dir)
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    raw_counts = per_row.groupBy("batch_id").agg(
        F.sum("_n").cast("long").alias("raw_rows"), F.count(F.lit(1)).cast("long").alias("_distinct")
    )
    staged = clean_feedback(raw).select("batch_id", "session_id")
    first = staged.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.min("batch_id").alias("_first"))
    marked = staged.join(first, "session_id", "left")
    staged_counts = marked.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("long").alias("staged_rows"),
        F.sum((F.col("batch_id") > F.col("_first")).cast("long")).alias("redelivered"),
    )
    joined = raw_counts.join(staged_counts, "batch_id", "left")
    return joined.select(
        "batch_id",
        "raw_rows",
        (F.col("raw_rows") - F.col("_distinct")).alias("exact_copies"),
        F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows"),
        F.coalesce("redelivered", F.lit(0)).cast("long").alias("redelivered"),
    )


def late_events_report_job(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Per batch: events with no time, events well before the batch hour, how late
    the latest is, and events from the future."""
    staged = cleaned(spark, data_dir)
    hour = F.to_timestamp("batch_id", "yyyyMMddHH")
    lag = F.unix_seconds(hour) - F.unix_seconds("interaction_timestamp")
    late = lag > F.lit(lateness_seconds)
    return staged.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.sum(F.col("interaction_timestamp").isNull().cast("long")).alias("no_time"),
        F.coalesce(F.sum(late.cast("long")), F.lit(0)).cast("long").alias("late_events"),
        F.max(F.when(late, F.floor(lag / 3600))).cast("long").alias("max_late_hours"),
        F.coalesce(F.sum((lag < F.lit(-3600)).cast("long")), F.lit(0)).cast("long").alias("future_events"),
    )


def hourly_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, users and purchases per UTC hour of interaction time."""
    return hourly_event_counts(cleaned(spark, data_dir))


def hourly_event_counts(staged: DataFrame) -> DataFrame:
    timed = staged.where(F.col("interaction_timestamp").isNotNull())
    return timed.groupBy(F.date_trunc("hour", "interaction_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.count_distinct("user_id").alias("users"),
        flag_count("purchased").alias("purchases"),
    )


def user_profile_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users whose newest logged profile differs from the user dimension."""
    newest = latest_profiles(cleaned(spark, data_dir), by_batch=False)
    known = user_snapshot(spark, data_dir).where(F.col("user_id").isNotNull())
    fields = ["username", "email", "age", "country", "city"]
    new = newest.select("user_id", *[F.col(f).alias(f"new_{f}") for f in fields])
    joined = known.join(new, "user_id", "inner")
    changed = F.filter(
        F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"new_{f}")), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull(),
    )
    out = joined.select(
        "user_id",
        changed.alias("changed"),
        F.col("country").alias("old_country"),
        "new_country",
        F.col("city").alias("old_city"),
        "new_city",
    )
    return out.where(F.size("changed") > 0)


def write_feedback_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw event as nested JSON, one folder per batch, and read all
    folders back flattened."""
    root = f"{new_run_dir(spark, 'json')}/logs"
    write_feedback_json(raw_logs(spark, data_dir), root)
    back = read_feedback_json(spark, root)
    return back.select(*[c for c in RAW_FEEDBACK_LOGS.fieldNames() if c != "file_name"])




# --------------------------------------------------------------------------- test data


def synthesize_feedback_job(spark: SparkSession, data_dir: str, n_rows: int | None = None, seed: int = 42) -> DataFrame:
    """A seeded raw event table of ``n_rows`` events drawn from the release and place
    lookups (default: eight per catalog row, so that it grows with the catalog)."""
    releases = catalog(spark, data_dir)
    places = read_table(spark, data_dir, "place_names")
    n = 8 * releases.count() if n_rows is None else n_rows
    return synthesize_feedback(spark, releases, places, n, seed)


def inject_missing_values_job(spark: SparkSession, data_dir: str, rate: float = 0.0625, seed: int = 7) -> DataFrame:
    """The raw logs with one scalar field blanked in about ``rate`` of rows."""
    return inject_missing_values(raw_logs(spark, data_dir), rate, seed)


def inject_duplicates_job(spark: SparkSession, data_dir: str, lo: float = 0.025, hi: float = 0.10, seed: int = 11) -> DataFrame:
    """The raw logs plus exact copies of a random share of rows."""
    return inject_duplicates(raw_logs(spark, data_dir), lo, hi, seed)


# --------------------------------------------------------------------------- sketches and graphs


def approx_distinct_users_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.approx_distinct_users_per_day(fact_history(spark, data_dir), date_dim(spark))


def approx_session_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.approx_session_length_quantiles(fact_history(spark, data_dir))


def approx_top_releases_job(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return graph.top_releases_in_stream(cleaned(spark, data_dir), k)


def user_release_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch_root(spark)
    return graph.user_release_components(fact_history(spark, data_dir))


def release_graph_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch_root(spark)
    return graph.release_graph_rank(fact_history(spark, data_dir))


# --------------------------------------------------------------------------- models


def negative_feedback_classifier_job(spark: SparkSession, data_dir: str, seed: int = 5) -> DataFrame:
    """Fill in negative-versus-positive feedback where the label is missing."""
    return models.negative_feedback_classifier(fact_history(spark, data_dir), seed)


def user_segments_job(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 3) -> DataFrame:
    """A few behaviour segments of users, for reporting."""
    return models.user_segments(fact_history(spark, data_dir), k, seed)


def purchase_propensity_model_job(spark: SparkSession, data_dir: str, seed: int = 9) -> DataFrame:
    """Purchase probability of every fact row."""
    return models.purchase_propensity(fact_history(spark, data_dir), user_snapshot(spark, data_dir), seed)


def release_recommendations_als_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` unseen releases for every user, by implicit-feedback ALS."""
    return models.release_recommendations(fact_history(spark, data_dir), k)


def release_neighbours_job(spark: SparkSession, data_dir: str, block: int = similarity.PAIR_BLOCK) -> DataFrame:
    """Ten most similar releases per release by shared buyers (exact Jaccard)."""
    return similarity.release_similarity_top(fact_history(spark, data_dir), 10, block)


def approx_similar_release_pairs_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Release pairs with strongly overlapping buyers (Jaccard at least 0.5)."""
    return similarity.similar_release_pairs(fact_history(spark, data_dir), threshold)

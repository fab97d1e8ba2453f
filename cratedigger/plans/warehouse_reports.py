"""Work on a loaded warehouse: checks before reports run, and the reports as tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedigger.operators import reports
from cratedigger.plans.pipelines import Warehouse
from cratedigger.plans.warehouse import TOTALS
from cratedigger.schemas import RELEASE_META, RELEASE_STYLES_BRIDGE, STYLES_DIM
from cratedigger.sources.storage import cut_lineage


def _check(name: str, rows: Column, broken: Column) -> list[Column]:
    total = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in (rows, broken)]
    return [F.lit(name).alias("check_name"), total[0].alias("n_rows"), total[1].alias("n_violations")]


def _unique(name: str, table: DataFrame, key: str) -> DataFrame:
    n = F.col("count")
    return table.where(F.col(key).isNotNull()).groupBy(key).count().agg(*_check(name, n, F.when(n > 1, n)))


def _linked(name: str, facts: DataFrame, key: str, table: DataFrame, other: str) -> DataFrame:
    n = F.col("count")
    known = table.select(F.col(other).alias(key)).distinct().withColumn("_known", F.lit(True))
    per_key = facts.where(F.col(key).isNotNull()).groupBy(key).count().join(known, key, "left")
    return per_key.agg(*_check(name, n, F.when(F.col("_known").isNull(), n)))


def check_star_schema(facts: DataFrame, users: DataFrame, releases: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per check of keys, links and values: the rows looked at, and those that
    break it. Keys and links look at rows that have the key; NULLs break no value check."""

    def miscounted(flag: str, count: str) -> Column:
        return ((F.col(flag) == 1) & (F.col(count) == 0)) | ((F.col(flag) == 0) & (F.col(count) > 0))

    broken = {
        "no_user": F.col("user_id").isNull(),
        "no_date": F.col("date_id").isNull(),
        "no_release": F.col("input_release_id").isNull(),
        "rank_range": F.greatest("recommendation_rank", "would_recommend_to_friend_rank") > 5,
        "purchase_count": miscounted("purchased", "n_recs_purchased"),
        "wantlist_count": miscounted("added_to_wantlist", "n_recs_added_in_wantlist"),
    }
    values = facts.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(c).alias(name) for name, c in broken.items()])
    return reduce(
        DataFrame.unionByName,
        [
            _unique("unique_feedback_id", facts, "feedback_id"),
            _unique("unique_user_id", users, "user_id"),
            _unique("unique_release_id", releases, "release_id"),
            _linked("fact_user", facts, "user_id", users, "user_id"),
            _linked("fact_date", facts, "date_id", calendar, "date_id"),
            _linked("fact_release", facts, "input_release_id", releases, "release_id"),
            values.unpivot("n_rows", list(broken), "check_name", "n_violations"),
        ],
    )


def publish_reports(warehouse: Warehouse) -> DataFrame:
    """Bring the six standard reports up to date with all facts and current users, and
    publish each as a table that readers see once it is whole. Only facts loaded since
    the last time are read; stored totals stand for the others. Returns the reports as one
    table: report, its key values, measure and value."""
    warehouse.total_facts()
    totals, users = cut_lineage(warehouse.read_merged(TOTALS)), warehouse.read_users()
    sessions, per_release, per_user = (totals.where(F.col("subject") == s) for s in ("session", "release", "user"))
    releases = warehouse.published("release_meta_dim", RELEASE_META).read()
    bridge = warehouse.published("release_styles_bridge", RELEASE_STYLES_BRIDGE).read()
    styles = warehouse.published("styles_dim", STYLES_DIM).read()
    tables = {
        "conversion_rates": ([], reports.conversion_rates_of(sessions)),
        "multi_item_purchase_sessions": (["device_type", "device_os"], reports.multi_item_purchase_sessions_of(sessions)),
        "recommendation_relevance": (["recommendation_relevance"], reports.recommendation_relevance_of(sessions)),
        "stats_release_label": (["label_name"], reports.stats_release_label_of(per_release, releases)),
        "stats_release_style": (["style"], reports.stats_release_style_of(per_release, releases, bridge, styles)),
        "stats_user_city_country": (["user_country", "user_city"], reports.stats_user_city_country_of(per_user, users)),
    }
    long = []
    for name, (keys, report) in tables.items():
        table = warehouse.published(f"reports/{name}", report.schema)
        table.write(report)
        groups = [F.col(k) for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
        measures = [c for c in report.columns if c not in keys]
        flat = table.read().select(
            F.lit(name).alias("report"), groups[0].alias("group_1"), groups[1].alias("group_2"),
            *[F.col(c).cast("double").alias(c) for c in measures],
        )
        long.append(flat.unpivot(["report", "group_1", "group_2"], measures, "measure", "value"))
    return reduce(DataFrame.unionByName, long)


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What sets two results of ``publish_reports`` apart: one row for each figure that only one
    of them has, or that differs by more than a relative 1e-9."""
    keys = ["report", "group_1", "group_2", "measure"]
    # A sum over both sides matches NULL keys too, and tells a NULL value from a missing row.
    sides = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    both = sides.groupBy(*keys).agg(
        F.count_if(~F.col("_new")).alias("_n_old"), F.count_if("_new").alias("_n_new"),
        F.max(F.when(~F.col("_new"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("_new"), F.col("value"))).alias("new_value"),
    )
    before, after = F.col("old_value"), F.col("new_value")
    equal = F.abs(before - after) <= 1e-9 * F.greatest(F.abs(before), F.abs(after))
    change = F.when(F.col("_n_old") == 0, "added").when(F.col("_n_new") == 0, "removed")
    change = change.when(~(before.eqNullSafe(after) | F.coalesce(equal, F.lit(False))), "changed")
    return both.select(*keys, change.alias("change"), "old_value", "new_value").where("change is not null")

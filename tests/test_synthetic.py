from pyspark.sql import functions as F

from cratedigger.operators.synthetic import inject_duplicates, inject_missing_values, synthesize_feedback
from cratedigger.plans import jobs


def test_synthesis_is_repeatable_and_follows_rules(spark, small_dir):
    releases = jobs.catalog(spark, small_dir)
    places = spark.read.parquet(f"{small_dir}/place_names.parquet")
    a = synthesize_feedback(spark, releases, places, 12000, seed=1)
    b = synthesize_feedback(spark, releases.repartition(5), places, 12000, seed=1)
    assert a.exceptAll(b).count() == 0 and a.count() == 12000
    n = 12000
    assert abs(a.where(F.col("location_country").isNull()).count() / n - 0.10) < 0.02
    assert abs(a.where(F.col("familiarity") == "new").count() / n - 0.70) < 0.02
    bad_rank = a.where(
        F.col("feedback").isin("dislike", "strong dislike") & (F.col("recommendation_rank").cast("int") > 2)
    ).count()
    assert bad_rank == 0
    bad_os = a.where((F.col("device_type") == "mobile") & ~F.col("device_os").isin("Android", "iOS")).count()
    assert bad_os == 0
    assert a.select("user_id").distinct().count() == n


def test_dirtying_shares(spark, small_dir):
    raw = jobs.raw_logs(spark, small_dir)
    n = raw.count()
    dirty = inject_missing_values(raw, rate=0.2, seed=3)
    assert dirty.count() == n
    assert abs(dirty.exceptAll(raw).count() / n - 0.2) < 0.05
    dup = inject_duplicates(raw, 0.05, 0.05, seed=4)
    extra = dup.count() - n
    assert abs(extra / n - 0.05) < 0.03
    assert dup.subtract(raw).count() == 0  # every extra row copies an input row


def test_equal_rows_are_copied_apart(spark):
    same = spark.range(20000).select(F.lit("a").alias("x"), (F.col("id") % 2).alias("y"))
    copied = inject_duplicates(same, 0.1, 0.1, seed=4)
    assert abs(copied.count() - 22000) < 200
    assert inject_duplicates(same.repartition(7), 0.1, 0.1, seed=4).exceptAll(copied).count() == 0


def test_skewed_draws_give_a_hot_account_and_returning_users(spark, small_dir):
    releases, places = jobs.catalog(spark, small_dir), spark.read.parquet(f"{small_dir}/place_names.parquet")
    draw = lambda source: synthesize_feedback(spark, source, places, 8000, seed=2, n_users=1000, skew=3)
    a = draw(releases)
    assert a.exceptAll(draw(releases.repartition(5))).count() == 0 and a.count() == 8000
    users = sorted((r["count"] for r in a.groupBy("user_id").count().collect()), reverse=True)
    assert abs(users[0] / 8000 - 0.1) < 0.02 and 300 < len(users) <= 1000
    assert a.select("user_id", "username", "email", "age").distinct().count() == len(users)
    top = a.groupBy("input_url").count().agg(F.max("count")).first()[0]
    assert top > 5 * 8000 / releases.select("release_id").distinct().count()

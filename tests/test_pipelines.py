import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratedigger.plans import jobs
from cratedigger.plans.pipelines import Warehouse, build_catalog, load_all_feedback, load_batches, withdraw_batches
from cratedigger.schemas import RAW_FEEDBACK_LOGS
from cratedigger.sources.storage import new_run_dir


def test_batch_without_files_is_no_work(spark, small_dir):
    assert jobs.stage_feedback_batch_job(spark, small_dir, "2099010100").count() == 0
    assert jobs.load_feedback_batch_job(spark, small_dir, "2099010100").count() == 0
    users = jobs.upsert_user_dim_job(spark, small_dir, "2099010100")
    assert sorted(users.collect(), key=repr) == sorted(jobs.user_snapshot(spark, small_dir).collect(), key=repr)


def _fresh(spark, small_dir):
    wh = Warehouse(spark, new_run_dir(spark, "law"))
    wh.ensure_tables(jobs.fact_history(spark, small_dir), jobs.user_snapshot(spark, small_dir))
    return wh


def test_loading_together_equals_loading_one_by_one(spark, small_dir):
    raw = jobs.raw_logs(spark, small_dir)
    batches = sorted(r[0] for r in raw.select("batch_id").distinct().collect())[:6]
    one_by_one, together = _fresh(spark, small_dir), _fresh(spark, small_dir)
    for b in batches:
        load_batches(one_by_one, raw, [b])
    load_batches(together, raw, batches)
    for read in (lambda w: w.read_facts(), lambda w: w.read_users()):
        a = sorted(map(tuple, read(one_by_one).collect()), key=repr)
        b = sorted(map(tuple, read(together).collect()), key=repr)
        assert a == b
    assert one_by_one.read_facts().where(F.col("batch_id").isNotNull()).count() > 0


def test_backfill_loads_every_batch_after_the_latest_one(spark, small_dir):
    raw = jobs.raw_logs(spark, small_dir)
    batches = sorted(r[0] for r in raw.select("batch_id").distinct().collect())[:8]
    raw = raw.where(F.col("batch_id").isin(batches))
    ordered, late = _fresh(spark, small_dir), _fresh(spark, small_dir)
    load_all_feedback(ordered, raw)
    load_batches(late, raw, batches[-1:])
    load_all_feedback(late, raw.where(F.col("batch_id") < batches[4]), chunk_size=3)
    load_all_feedback(late, raw, chunk_size=2)
    load_batches(late, raw, batches[:1])  # a replay leaves newer profiles alone
    for read in (lambda w: w.read_facts().drop("feedback_id"), lambda w: w.read_users()):
        assert sorted(map(repr, read(late).collect())) == sorted(map(repr, read(ordered).collect()))


def test_failed_publish_leaves_the_earlier_catalog(spark, small_dir):
    catalog = jobs.read_table(spark, small_dir, "release_catalog")
    warehouse = Warehouse(spark, new_run_dir(spark, "catalog"))
    counts = {r["table_name"]: r["row_count"] for r in build_catalog(spark, catalog, warehouse).collect()}
    broken = catalog.withColumn("styles", F.raise_error(F.lit("made to fail")).cast("array<string>"))
    with pytest.raises(Exception, match="made to fail"):
        build_catalog(spark, broken, warehouse).collect()
    styles = warehouse.published("styles_dim", StructType.fromDDL("style_id long, style string"))
    assert spark.read.parquet(f"{styles.path}/{styles.latest()[2]}").count() == counts["styles_dim"]


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_replays_and_withdrawals_leave_what_a_fresh_load_gives(spark, small_dir):
    raw = jobs.raw_logs(spark, small_dir)
    batches = sorted(r[0] for r in raw.select("batch_id").distinct().collect())[:5]
    raw = raw.where(F.col("batch_id").isin(batches))
    fewer = raw.where((F.col("batch_id") != batches[1]) & ((F.col("batch_id") != batches[4]) | (F.crc32("session_id") % 2 == 0)))
    replayed, withdrawn, fresh = _fresh(spark, small_dir), _fresh(spark, small_dir), _fresh(spark, small_dir)
    load_all_feedback(replayed, raw)
    before = _rows(replayed.read_users())
    load_batches(replayed, fewer, [batches[1], batches[4]])  # one lost all its rows, one lost half
    load_all_feedback(fresh, fewer)
    for read in (lambda w: w.read_facts().drop("feedback_id"), lambda w: w.read_users(), lambda w: w.read_staged()):
        assert _rows(read(replayed)) == _rows(read(fresh))
    assert _rows(replayed.read_users(as_of=1)) == before  # earlier loads stay readable

    load_all_feedback(withdrawn, raw)
    kept = _rows(withdrawn.read_facts().where(~F.coalesce(F.col("batch_id").isin(batches[1:3]), F.lit(False))))
    for _ in range(2):
        withdraw_batches(withdrawn, [batches[1], batches[2], "2099010100"])
        assert _rows(withdrawn.read_facts()) == kept
    without = _fresh(spark, small_dir)
    load_all_feedback(without, raw.where(~F.col("batch_id").isin(batches[1:3])))
    assert _rows(withdrawn.read_users()) == _rows(without.read_users())


def test_calendar_follows_the_facts(spark):
    row = {f.name: None for f in RAW_FEEDBACK_LOGS.fields} | {"user_id": "a", "batch_id": "2031020100", "file_name": "1.json"}
    # Events made up for the test; the calendar ends before both.
    raw = spark.createDataFrame([row | {"interaction_timestamp": f"2031-0{m}-01T00:00:00Z", "session_id": str(m)} for m in (1, 2)], RAW_FEEDBACK_LOGS)
    spans = []
    for follow in (False, True):
        wh = Warehouse(spark, new_run_dir(spark, "calendar"), follow_facts=follow)
        wh.ensure_tables()
        load_batches(wh, raw, ["2031020100"])
        spans.append(wh.read_users().selectExpr("cast(first_interaction_date as string)", "cast(latest_interaction_date as string)").first())
        assert wh.calendar_for(wh.read_facts()).count() == (32 if follow else 365)
    assert [tuple(s) for s in spans] == [("2031-02-01", "2031-02-01"), ("2031-01-01", "2031-02-01")]

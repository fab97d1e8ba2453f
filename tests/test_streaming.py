"""File streams that are stopped and started again, against one batch load."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cratedigger.plans import jobs
from cratedigger.plans.pipelines import load_all_feedback
from cratedigger.sources.storage import SnapshotTable, list_subdirs, new_run_dir, write_feedback_json
from cratedigger.streaming import feedback_stream as streams


@pytest.fixture
def halves(spark, small_dir):
    """Raw logs of a few batches, in two deliveries that each hold part of every batch."""
    raw = jobs.raw_logs(spark, small_dir)
    batches = sorted(r[0] for r in raw.select("batch_id").distinct().collect())[:12]
    raw = raw.where(F.col("batch_id").isin(batches))
    first = F.pmod(F.xxhash64("session_id", "email"), F.lit(2)) == 0
    return raw, raw.where(first), raw.where(~first)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_load_survives_a_stop_and_takes_files_added_later(spark, small_dir, halves, monkeypatch):
    raw, first, second = halves
    root = new_run_dir(spark, "landing")
    streamed = jobs.new_warehouse(spark, small_dir, "streamed")
    checkpoint = f"{streamed.root}/_checkpoint"
    write_feedback_json(first, f"{root}/first")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped between staging and facts")

    with monkeypatch.context() as patched:
        patched.setattr(streams, "load_staged", stop)
        with pytest.raises(Exception, match="stopped between"):
            streams.load_feedback_stream(spark, root, streamed, checkpoint)
    streams.load_feedback_stream(spark, root, streamed, checkpoint)
    write_feedback_json(second, f"{root}/second")
    streams.load_feedback_stream(spark, root, streamed, checkpoint)

    whole = jobs.new_warehouse(spark, small_dir, "whole")
    load_all_feedback(whole, raw)
    assert _rows(streamed.read_facts().drop("feedback_id")) == _rows(whole.read_facts().drop("feedback_id"))
    assert _rows(streamed.read_users()) == _rows(whole.read_users())
    ids = streamed.read_facts().select("feedback_id")
    assert ids.distinct().count() == ids.count()


def test_aggregates_keep_their_state_over_a_restart(spark, halves):
    raw, first, second = halves
    root, run = new_run_dir(spark, "landing"), new_run_dir(spark, "aggregates")
    totals = SnapshotTable(spark, f"{run}/totals", spark.createDataFrame(
        [], "device_type string, events bigint, purchases bigint, wantlist_adds bigint, items_purchased bigint").schema)
    for name, part in (("first", first), ("second", second)):
        write_feedback_json(part, f"{root}/{name}")
        streams.dedup_events_stream(spark, root, f"{run}/events", f"{run}/_events")
        streams.device_totals_stream(spark, root, totals, f"{run}/_totals")
    assert list_subdirs(spark, f"{run}/_events/state") == ["0"]  # events are kept in one state, not two
    clean = jobs.clean_feedback(raw)
    events = clean.groupBy(*streams.DEDUP_KEY).agg(F.min("batch_id"), F.count_distinct("batch_id"))
    assert sorted(map(tuple, streams.read_dedup_events(spark, f"{run}/events").collect()), key=repr) == sorted(map(tuple, events.collect()), key=repr)
    expected = {r["device_type"]: r["count"] for r in clean.groupBy("device_type").count().collect()}
    assert {r["device_type"]: r["events"] for r in totals.read().collect()} == expected


def test_load_reads_files_once_in_parallel_and_names_damaged_ones(spark, small_dir, halves):
    _, first, _ = halves
    root = new_run_dir(spark, "landing")
    write_feedback_json(first, root)
    batch = sorted(list_subdirs(spark, root))[0]
    # Made-up files: cut off in one known hour, in one without other files, and in no hour folder; one without events.
    for folder, name, text in ((batch, "cut.json", '[{"email": "a'), ("2031010101", "cut.json", "[{"), ("elsewhere", "cut.json", "["), ("2031010102", "none.json", "[]")):
        (Path(root) / folder).mkdir(exist_ok=True)
        (Path(root) / folder / name).write_text(text)
    single = []

    def parses_alone(frame, n):
        single.append(n)
        return coalesce(frame, n)

    coalesce = type(first).coalesce
    streamed = jobs.new_warehouse(spark, small_dir, "damaged")
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(streams, "load_staged", lambda *args: None)
        patched.setattr(type(first), "coalesce", parses_alone)
        for late in ("2031010103", "2031010104"):  # the second run finds nothing but a file without events
            streams.load_feedback_stream(spark, root, streamed, f"{streamed.root}/_checkpoint")
            (Path(root) / late).mkdir()
            (Path(root) / late / "none.json").write_text("[]")
    assert single == []
    names = [r["file_name"].split("/")[-2] for r in spark.read.parquet(f"{streamed.root}/_checkpoint-damaged").collect()]
    assert sorted(names) == sorted([batch, "2031010101", "elsewhere"])
    landed = spark.read.parquet(f"{streamed.root}/_checkpoint-landed").where("batch_id is not null")
    assert landed.count() == first.count()

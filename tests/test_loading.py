import datetime as dt
import re

from pyspark.sql import functions as F

from cratedigger.operators.cleaning import dedup_batches
from cratedigger.operators.dimensions import date_dim
from cratedigger.operators.loading import (
    append_feedback_fact,
    dense_index,
    latest_profiles,
    merge_user_changes,
    one_row_per_interaction,
    place_facts,
    placed_facts,
    upsert_user_dim,
    user_changes,
    users_of_changes,
)
from cratedigger.schemas import STAGED_FEEDBACK, USER_DIM

T0 = dt.datetime(2025, 1, 6, 10, 0, 0)


def staged_row(**over):
    # Made-up staged events for the test.
    base = dict(
        username="a", email="a@x.example", user_id="u1", age=30, feedback="like",
        input_url="https://records.example/release/12", recommendation_rank=4, would_recommend_to_friend_rank=4,
        purchased=1, added_to_wantlist=0, familiarity="new", shared_with_friends=1,
        recommendation_relevance="balanced", interaction_timestamp=T0, country="X", city="Y",
        device_type="Laptop", device_os="Linux", device_browser="Chrome", session_id="s1",
        session_duration=100, n_clicks=3, n_recs_purchased=2, n_recs_added_in_wantlist=0, batch_id="2025010612",
    )
    base.update(over)
    return tuple(base[f.name] for f in STAGED_FEEDBACK.fields)


def test_one_row_per_interaction(spark):
    rows = [
        staged_row(session_id="s2"), staged_row(session_id="s1"),  # one user, one second: one row (s1)
        staged_row(user_id=None, session_id="a"), staged_row(user_id=None, session_id="b"),  # NULL users: two
    ]
    df = spark.createDataFrame(rows, STAGED_FEEDBACK)
    out = one_row_per_interaction(df)
    assert out.count() == 3
    assert out.where("user_id = 'u1'").first()["session_id"] == "s1"
    assert one_row_per_interaction(df, collapse_anonymous=True).count() == 2


def test_surrogate_ids_dense_and_above_max(spark):
    rows = [staged_row(session_id=f"s{i}", interaction_timestamp=T0 + dt.timedelta(seconds=i)) for i in range(3)]
    df = spark.createDataFrame(rows, STAGED_FEEDBACK)
    assert sorted(r[0] for r in append_feedback_fact(df, 0).select("feedback_id").collect()) == [1, 2, 3]
    assert sorted(r[0] for r in append_feedback_fact(df, 7).select("feedback_id").collect()) == [8, 9, 10]


def test_ids_follow_batch_order(spark):
    rows = [staged_row(batch_id=b, session_id=f"s{i}", interaction_timestamp=T0 + dt.timedelta(seconds=i))
            for i, b in enumerate(["2025010700", "2025010612", "2025010700", "2025010612"])]
    facts = append_feedback_fact(spark.createDataFrame(rows, STAGED_FEEDBACK), 10)
    by_batch = {b: sorted(r[0] for r in facts.where(F.col("batch_id") == b).select("feedback_id").collect())
                for b in ["2025010612", "2025010700"]}
    assert by_batch == {"2025010612": [11, 12], "2025010700": [13, 14]}


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [staged_row(session_id=f"s{i}", user_id=f"u{i % 7}", interaction_timestamp=T0 + dt.timedelta(seconds=i))
            for i in range(200)]
    df = spark.createDataFrame(rows, STAGED_FEEDBACK)
    a = sorted(map(tuple, append_feedback_fact(df.repartition(1), 0).collect()))
    b = sorted(map(tuple, append_feedback_fact(df.repartition(13), 0).collect()))
    assert a == b


def test_dense_index(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    idx = sorted(r[0] for r in dense_index(df, ["k"]).select("_index").collect())
    assert idx == list(range(500))


def test_upsert_cases(spark):
    target = spark.createDataFrame(
        [
            ("u1", "old", "old@x.example", 30, "A", "B", dt.date(2024, 12, 24), dt.date(2024, 12, 25)),
            ("u2", "kept", "k@x.example", 40, "C", "D", dt.date(2024, 12, 24), dt.date(2024, 12, 24)),
            (None, "ghost", None, None, None, None, None, None),
            (None, "ghost", None, None, None, None, None, None),
        ],
        USER_DIM,
    )
    staged = spark.createDataFrame(
        [
            staged_row(user_id="u1", email=None, username="new"),
            staged_row(user_id="u3", username="fresh"),
            staged_row(user_id=None, username="anon"),
        ],
        STAGED_FEEDBACK,
    )
    facts = spark.createDataFrame([("u1", 20241226, staged.first()["batch_id"])], "user_id string, date_id int, batch_id string")
    source = users_of_changes(merge_user_changes(user_changes(staged, facts, date_dim(spark))))
    out = {(r["user_id"], r["username"]): r.asDict() for r in upsert_user_dim(target, source).collect()}
    assert out[("u1", "new")]["email"] is None
    assert out[("u1", "new")]["first_interaction_date"] == dt.date(2024, 12, 26)
    assert out[("u2", "kept")]["email"] == "k@x.example"
    assert out[("u3", "fresh")]["first_interaction_date"] == T0.date()
    assert sum(1 for k in out if k[0] is None) == 1  # the two NULL-id rows are identical
    assert upsert_user_dim(target, source).count() == 5


def test_latest_profile_prefers_latest_batch_then_time(spark):
    staged = spark.createDataFrame(
        [
            staged_row(batch_id="2025010612", username="late_time", interaction_timestamp=T0 + dt.timedelta(days=3)),
            staged_row(batch_id="2025010700", username="newest_batch", session_id="s9"),
            staged_row(batch_id="2025010700", username="lower_session", session_id="s1"),
            staged_row(batch_id="2025010700", username="no_time", interaction_timestamp=None, session_id="s0"),
        ],
        STAGED_FEEDBACK,
    )
    assert latest_profiles(staged).first()["username"] == "lower_session"
    assert latest_profiles(staged, by_batch=False).first()["username"] == "late_time"


def test_facts_of_a_load_need_one_shuffle(spark):
    """Removing repeats, numbering and writing by batch all use the same parts of batches."""
    rows = [staged_row(session_id=f"s{i}", interaction_timestamp=T0 + dt.timedelta(seconds=i)) for i in range(3)]
    plan = append_feedback_fact(spark.createDataFrame(rows, STAGED_FEEDBACK), 0)._jdf.queryExecution().executedPlan().toString()
    keys = {re.sub(r"#\d+L?", "", k) for k in re.findall(r"hashpartitioning\((.*), \d+\)", plan)}
    assert keys == {"batch_id, _part"}


def test_facts_of_stored_places_need_no_shuffle_of_events(spark, tmp_path):
    """Events whose places among the facts are stored give the same facts where they lie."""
    rows = [
        staged_row(batch_id=b, session_id=s, user_id=u, email=e, interaction_timestamp=t)
        for b in ("2025010612", "2025010700") for s in ("s1", "s2", None) for u in ("u1", "u2", None)
        for e in ("a@x.example", None) for t in (T0, T0 + dt.timedelta(seconds=9), None)
    ]
    staged = spark.createDataFrame(rows, STAGED_FEEDBACK)
    for collapse in (False, True):
        path = f"{tmp_path}/{collapse}"
        place_facts(dedup_batches(staged, 2), collapse).write.parquet(path)
        facts = placed_facts(spark.read.parquet(path), 10)
        assert sorted(map(repr, facts.collect())) == sorted(map(repr, append_feedback_fact(staged, 10, collapse).collect()))
        shuffled = re.findall(r"\n[^\n]*Exchange hashpartitioning[^\n]*\n([^\n]*)", facts._jdf.queryExecution().executedPlan().toString())
        assert shuffled and all("partial_max" in below for below in shuffled)

from pyspark.sql import functions as F

from cratedigger.operators.cleaning import clean_feedback, flatten_events, nest_events
from cratedigger.schemas import RAW_FEEDBACK_LOGS


def raw_row(**over):
    # Made-up events for the test; every field is invented.
    base = dict(
        username="dj_one", email="dj_one@inbox.example", user_id="u-1", location_country="  caszan yarost",
        location_city="\t new YORK ", device_type="DESKTOP", device_os=" macOS ", device_browser="  chrome ",
        age=" 33", feedback="like", input_url="https://records.example/release/12", recommendation_rank="4",
        would_recommend_to_friend_rank="N/A", session_id="s-1", session_duration=100, n_clicks=3,
        purchased_status=" YES", purchased_count=2, added_to_wantlist_status="no", added_to_wantlist_count=0,
        familiarity="new", shared_with_friends="maybe", recommendation_relevance="balanced",
        interaction_timestamp="2025-01-06T00:25:34Z", batch_id="2025010600",
        file_name="logs/2025010600/feedback_1.json",
    )
    base.update(over)
    return tuple(base[f.name] for f in RAW_FEEDBACK_LOGS.fields)


def test_clean_feedback_values(spark):
    df = spark.createDataFrame([raw_row()], RAW_FEEDBACK_LOGS)
    r = clean_feedback(df).collect()[0].asDict()
    assert r["country"] == "Caszan Yarost" and r["city"] == "New York"
    assert r["device_type"] == "Desktop" and r["device_os"] == "macOS" and r["device_browser"] == "Chrome"
    assert r["age"] == 33 and r["recommendation_rank"] == 4 and r["would_recommend_to_friend_rank"] is None
    assert r["purchased"] == 1 and r["added_to_wantlist"] == 0 and r["shared_with_friends"] is None
    assert r["n_recs_purchased"] == 2 and r["batch_id"] == "2025010600"


def test_dedup_per_batch_with_null_keys(spark):
    rows = [
        raw_row(email=None),
        raw_row(email=None),  # exact copy
        raw_row(email=" NONE "),  # a sentinel: the same key once cleaned
        raw_row(email=None, batch_id="2025010612"),  # delivered again later: kept
        raw_row(interaction_timestamp="not-a-date"),
        raw_row(interaction_timestamp=""),  # both junk times: one key
    ]
    out = clean_feedback(spark.createDataFrame(rows, RAW_FEEDBACK_LOGS))
    assert out.count() == 3
    assert out.where(F.col("interaction_timestamp").isNull()).count() == 1


def test_nested_round_trip(spark):
    df = spark.createDataFrame([raw_row(), raw_row(location_country=None, location_city=None)], RAW_FEEDBACK_LOGS)
    back = flatten_events(nest_events(df)).select(*df.columns)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)

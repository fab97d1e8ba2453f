from cratedigger.operators import reports
from cratedigger.schemas import FEEDBACK_FACT, USER_DIM, _struct

FACT = _struct(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEEDBACK_FACT.fields[:-1]))


def fact(**over):
    # Made-up fact rows for the test.
    base = dict(
        feedback_id=1, date_id=20250106, user_id="u1", input_release_id=1, feedback="like", recommendation_rank=1,
        would_recommend_to_friend_rank=1, purchased=1, added_to_wantlist=0, familiarity="new", shared_with_friends=1,
        recommendation_relevance="balanced", device_type="Laptop", device_os="Linux", device_browser="Chrome",
        session_duration=60, n_clicks=1, n_recs_purchased=1, n_recs_added_in_wantlist=0,
    )
    base.update(over)
    return tuple(base[f.name] for f in FACT.fields)


def test_conversion_rates_empty_table(spark):
    out = reports.conversion_rates(spark.createDataFrame([], FACT)).collect()
    assert len(out) == 1
    assert tuple(out[0]) == (0, None, None, None, None)


def test_conversion_rates_rounding(spark):
    rows = [fact(purchased=1 if i < 201 else 0) for i in range(20000)]
    r = reports.conversion_rates(spark.createDataFrame(rows, FACT)).first()
    assert r["purchased_sessions"] == 201 and r["purchase_rate"] == 1.01


def test_city_report_rounds_exactly(spark):
    rows = [fact(recommendation_rank=2 if i == 0 else 1) for i in range(200)] + [fact(recommendation_rank=None)]
    users = spark.createDataFrame([("u1", "n", "e", 30, "A", "B", None, None)], USER_DIM)
    r = reports.stats_user_city_country(spark.createDataFrame(rows, FACT), users).first()
    assert r["avg_recommendation_rank"] == 1.01


def test_style_report_counts_each_style(spark):
    facts = spark.createDataFrame([fact(input_release_id=1), fact(input_release_id=99)], FACT)
    releases = spark.createDataFrame([(1,)], "release_id bigint")
    bridge = spark.createDataFrame([(1, 0), (1, 1)], "release_id bigint, style_id bigint")
    styles = spark.createDataFrame([("Dub", 0), ("House", 1)], "style string, style_id bigint")
    out = {r["style"]: r["cnt"] for r in reports.stats_release_style(facts, releases, bridge, styles).collect()}
    assert out == {"Dub": 1, "House": 1}


def test_rollup_total_exists_without_facts(spark):
    from cratedigger.operators.dimensions import date_dim

    out = reports.conversion_rollup_by_calendar(spark.createDataFrame([], FACT), date_dim(spark)).collect()
    assert [tuple(r) for r in out] == [(0, None, None, None, 0, 0, None)]

import datetime as dt

from cratedigger.operators.dimensions import date_dim, release_meta_dim, release_styles_bridge, styles_dim
from cratedigger.schemas import RAW_RELEASE

# Made-up catalog rows for the test.
ROWS = [
    (1, "CAT1", "  First ", ["Electronic"], ["Dub", " Dub"], "C1", "Label A", "1999", True, ["A", "B"],
     -1.0, 5.0, 4.2, 0.0, 1.0, 2.0, 3.0, 0.5, 2),
    (2, "  ", None, None, [], "C2", "N/A", "19991231", False, [], 3.0, -2.0, None, -1.0, None, None, None, None, -1),
    (3, "none", "Third", ["Rock"], None, None, "Label B", "1900", False, ["C", None], 0.0, 0.0, 1.0, 2.0,
     1.0, 1.0, 1.0, 0.0, 0),
    (4, "CAT4", "Fourth", ["Rock"], ["house", "House", "  "], None, None, "2026", False, None, 1.0, 1.0, 1.0,
     1.0, 1.0, 1.0, 1.0, 1.0, 1),
]


def catalog(spark):
    return spark.createDataFrame(ROWS, RAW_RELEASE)


def test_release_meta_dim(spark):
    got = {r["release_id"]: r.asDict() for r in release_meta_dim(catalog(spark)).collect()}
    assert got[1]["artist_name"] == "A/ B" and got[1]["release_title"] == "First" and got[1]["release_year"] == 1999
    assert got[1]["have"] is None and got[1]["ratings"] == 0.0
    assert got[2]["catno"] is None and got[2]["label_name"] == "N/A" and got[2]["artist_name"] is None
    assert got[2]["release_year"] is None and got[2]["want"] is None and got[2]["video_count"] is None
    assert got[3]["catno"] == "none" and got[3]["artist_name"] == "C" and got[3]["release_year"] == 1900
    assert got[4]["release_year"] is None and got[4]["artist_name"] is None


def test_styles_and_bridge(spark):
    raw = catalog(spark)
    styles = styles_dim(raw)
    assert sorted(map(tuple, styles.collect())) == [("Dub", 0), ("House", 1), ("house", 2)]
    bridge = sorted(map(tuple, release_styles_bridge(raw, styles).collect()))
    assert bridge == [(1, 0), (4, 1), (4, 2)]




def test_date_dim_monday(spark):
    cal = {r["date"]: r.asDict() for r in date_dim(spark).collect()}
    assert len(cal) == 365
    monday = cal[dt.date(2024, 12, 30)]
    assert (monday["year"], monday["week"], monday["day_of_week"], monday["is_weekend"]) == (2024, 1, 1, 0)
    assert cal[dt.date(2024, 12, 28)]["is_weekend"] == 1
    assert sum(r["is_weekend"] for r in cal.values()) == 104
    legacy = date_dim(spark, weekend_days=(1, 6, 7)).where("is_weekend = 1").count()
    assert legacy == 156

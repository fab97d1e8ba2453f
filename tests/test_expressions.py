import datetime as dt

from pyspark.sql import functions as F

from cratedigger.functions import expressions as X


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strip_removes_unicode_white_space(spark):
    df = one_col(spark, ["\t new YORK  ", "　x\n", None])
    assert [r[0] for r in df.select(X.strip("v")).collect()] == ["new YORK", "x", None]


def test_sentinels_become_null(spark):
    df = one_col(spark, ["", "  ", " N/A", "NONE", "nonesuch", "n/a\t"])
    got = [r[0] for r in df.select(X.nullify_sentinel("v")).collect()]
    assert got == [None, None, None, None, "nonesuch", None]


def test_title_case_after_any_non_alphanumeric(spark):
    df = one_col(spark, ["new york", "saint-denis", "ÉCOLE du  nord", "2nd st", "o'neil", "", None])
    got = [r[0] for r in df.select(X.title("v")).collect()]
    assert got == ["New York", "Saint-Denis", "École Du  Nord", "2nd St", "O'Neil", "", None]


def test_unsigned_integers(spark):
    df = one_col(spark, ["31", " 33", "-3", "3.0", "abc", "4294967295", "4294967296", "99999999999999999999", None])
    got = [r[0] for r in df.select(X.uint("v")).collect()]
    assert got == [31, 33, None, None, None, 4294967295, None, None, None]


def test_yes_no(spark):
    df = one_col(spark, [" YES", "no", "maybe", None, "Yes "])
    assert [r[0] for r in df.select(X.yes_no("v")).collect()] == [1, 0, None, None, 1]


def test_event_time_and_date_key(spark):
    df = one_col(
        spark,
        ["2024-12-24T23:30:00Z", "junk", "2025-02-30T10:00:00Z", "2025-03-04T10:11:12+01:00", "2025-03-04 10:11:12", ""],
    )
    rows = df.select(X.parse_event_time("v").alias("t")).select("t", X.date_key("t")).collect()
    assert rows[0][0] == dt.datetime(2024, 12, 24, 23, 30) and rows[0][1] == 20241224
    assert all(r[0] is None and r[1] is None for r in rows[1:])


def test_release_id_from_url(spark):
    df = one_col(
        spark,
        ["https://x/release/12", "https://x/release/12-Foo", "https://x/release/", "https://x/release/5?ref=home",
         "http://m.x/release/45174", "https://x/release/99999999999999999999"],
    )
    assert [r[0] for r in df.select(X.release_id_from_url("v")).collect()] == [12, None, None, None, 45174, None]


def test_round_half_up_from_exact_ratio(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (0, 0), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(X.round_ratio(F.col("n"), F.col("d"), scale=1)).collect()]
    assert got == [1.01, 0.33, 0.67, None, 0.13]
    pct = [r[0] for r in df.select(X.round_ratio(F.col("n"), F.col("d"))).collect()]
    assert pct == [100.5, 33.33, 66.67, None, 12.5]

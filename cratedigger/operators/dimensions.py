"""Dimension building: the release catalog and the calendar.

The catalog steps are projections plus one explode; only the style
vocabulary and the bridge shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cratedigger.functions.expressions import blank_to_null, strip
from cratedigger.schemas import RELEASE_META_COLUMNS

CALENDAR_START = dt.date(2024, 12, 24)
CALENDAR_DAYS = 365
# ISO days of week counted as weekend (Monday is 1): Saturday and Sunday.
WEEKEND_DAYS = (6, 7)
YEAR_BOUNDS = (1900, 2025)
# Numeric catalog columns that are identifiers, not statistics.
NOT_STATISTICS = ("release_id", "release_year")


def join_artist_names(df: DataFrame, col: str = "artist_name", sep: str = "/ ") -> DataFrame:
    """Join an artist list into one text; NULL items are skipped, an empty list gives
    empty text, a NULL list NULL."""
    return df.withColumn(col, F.array_join(col, sep))


def blank_strings_to_null(df: DataFrame, strip_first: bool = True) -> DataFrame:
    """In every string column, strip text and turn empty text into NULL."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: blank_to_null(c, strip_first) for c in cols})


def validate_release_year(df: DataFrame, col: str = "release_year", bounds: tuple[int, int] = YEAR_BOUNDS) -> DataFrame:
    """Keep a year only when its text is exactly four ASCII digits in ``bounds``."""
    text = F.col(col)
    year = F.when(text.rlike(r"^[0-9]{4}$"), text.try_cast("int"))
    return df.withColumn(col, F.when(year.between(*bounds), year).cast("int"))


def negatives_to_null(df: DataFrame, exclude: Sequence[str] = NOT_STATISTICS) -> DataFrame:
    """Negative values become NULL in every numeric column except ``exclude``;
    zero stays and types are kept."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
    return df.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in cols})


def release_meta_with_styles(raw: DataFrame, strip_first: bool = True) -> DataFrame:
    """Cleaned releases, still carrying the raw ``styles`` list for the bridge."""
    df = join_artist_names(raw).drop("genre", "is_master_release")
    df = blank_strings_to_null(df, strip_first)
    df = validate_release_year(df)
    return negatives_to_null(df)


def release_meta_dim(raw: DataFrame, strip_first: bool = True) -> DataFrame:
    """Release dimension: one row per catalog row (repeats stay), 16 columns."""
    return release_meta_with_styles(raw, strip_first).select(*RELEASE_META_COLUMNS)


def _release_style_names(raw: DataFrame) -> DataFrame:
    """(release_id, style) for every stripped, non-empty style item."""
    items = raw.select("release_id", F.explode("styles").alias("style"))
    return items.select("release_id", strip("style").alias("style")).where(
        F.col("style").isNotNull() & (F.col("style") != "")
    )


def styles_dim(raw: DataFrame) -> DataFrame:
    """Distinct stripped style names, numbered 0, 1, 2, ... in UTF-8 byte order.

    The distinct is computed in parallel with partial aggregation; only the
    resulting vocabulary (one row per style name, a few thousand at most in a
    music catalog) is numbered in a single ordered window.
    """
    names = _release_style_names(raw).select("style").distinct()
    return names.select("style", (F.row_number().over(Window.orderBy("style")) - 1).cast("long").alias("style_id"))


def release_styles_bridge(raw: DataFrame, styles: DataFrame) -> DataFrame:
    """Distinct (release_id, style_id) links through the style names."""
    links = _release_style_names(raw).distinct()
    return links.join(styles, "style", "inner").select("release_id", "style_id").distinct()


def date_dim(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    days: int = CALENDAR_DAYS,
    weekend_days: Sequence[int] = WEEKEND_DAYS,
) -> DataFrame:
    """Calendar of ``days`` days from ``start``. ``week`` is the ISO week,
    ``day_of_week`` counts Monday as 1, ``is_weekend`` is 1 on ``weekend_days``."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    dow = F.weekday(F.col("date")) + 1
    return (
        spark.range(days)
        .select(d.alias("date"))
        .select(
            F.date_format("date", "yyyyMMdd").cast("int").alias("date_id"),
            "date",
            F.year("date").alias("year"),
            F.quarter("date").alias("quarter"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            F.weekofyear("date").alias("week"),
            dow.cast("int").alias("day_of_week"),
            F.when(dow.isin(*weekend_days), 1).otherwise(0).cast("int").alias("is_weekend"),
        )
    )


def date_dim_of_facts(facts: DataFrame, weekend_days: Sequence[int] = WEEKEND_DAYS) -> DataFrame:
    """The calendar from the least to the greatest date that ``facts`` hold; empty without
    one. A ``date_id`` that is no date is passed over."""
    date = F.expr("try_to_timestamp(cast(date_id as string), 'yyyyMMdd')").cast("date")
    first, last = facts.agg(F.min(date), F.max(date)).first()
    return date_dim(facts.sparkSession, first or CALENDAR_START, (last - first).days + 1 if first else 0, weekend_days)

"""Declared schemas of every table the engine reads or writes.

Schemas are declared rather than inferred: the raw logs hold numbers, sentinel
text and NULLs in the same fields, and an inferred type would change from file
to file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "array<string>": ArrayType(StringType()),
}


def _struct(columns: str) -> StructType:
    """A flat schema from ``"name type, name type"``, using the few column types
    these tables have."""
    fields = []
    for part in columns.split(","):
        name, dtype = part.split(maxsplit=1)
        fields.append(StructField(name, _TYPES[dtype.strip()]))
    return StructType(fields)


def _record(**fields: str) -> StructType:
    return StructType([StructField(n, _TYPES[t]) for n, t in fields.items()])

# Raw feedback events with nested fields flattened, as the logs table stores them.
RAW_FEEDBACK_DDL = (
    "username string, email string, user_id string, location_country string, "
    "location_city string, device_type string, device_os string, device_browser string, "
    "age string, feedback string, input_url string, recommendation_rank string, "
    "would_recommend_to_friend_rank string, session_id string, session_duration bigint, "
    "n_clicks bigint, purchased_status string, purchased_count bigint, "
    "added_to_wantlist_status string, added_to_wantlist_count bigint, familiarity string, "
    "shared_with_friends string, recommendation_relevance string, "
    "interaction_timestamp string"
)
RAW_FEEDBACK = _struct(RAW_FEEDBACK_DDL)
RAW_FEEDBACK_LOGS = _struct(RAW_FEEDBACK_DDL + ", batch_id string, file_name string")

# One raw event as the JSON files hold it: five nested records. Age and ranks are
# text because a sentinel can stand where a number belongs.
NESTED_FEEDBACK = StructType(
    [
        StructField("username", StringType()),
        StructField("email", StringType()),
        StructField("user_id", StringType()),
        StructField("location", _record(country="string", city="string")),
        StructField("device", _record(type="string", os="string", browser="string")),
        StructField("age", StringType()),
        StructField("feedback", StringType()),
        StructField("input_url", StringType()),
        StructField("recommendation_rank", StringType()),
        StructField("would_recommend_to_friend_rank", StringType()),
        StructField("session", _record(session_id="string", session_duration="bigint", n_clicks="bigint")),
        StructField("purchased", _record(status="string", count="bigint")),
        StructField("added_to_wantlist", _record(status="string", count="bigint")),
        StructField("familiarity", StringType()),
        StructField("shared_with_friends", StringType()),
        StructField("recommendation_relevance", StringType()),
        StructField("interaction_timestamp", StringType()),
    ]
)

# Cleaned events, one batch at a time (the staging table), plus the batch column.
STAGED_FEEDBACK_DDL = (
    "username string, email string, user_id string, age bigint, feedback string, "
    "input_url string, recommendation_rank bigint, would_recommend_to_friend_rank bigint, "
    "purchased int, added_to_wantlist int, familiarity string, shared_with_friends int, "
    "recommendation_relevance string, interaction_timestamp timestamp, country string, "
    "city string, device_type string, device_os string, device_browser string, "
    "session_id string, session_duration bigint, n_clicks bigint, n_recs_purchased bigint, "
    "n_recs_added_in_wantlist bigint, batch_id string"
)
STAGED_FEEDBACK = _struct(STAGED_FEEDBACK_DDL)
STAGED_COLUMNS = [f.name for f in STAGED_FEEDBACK.fields]

# The feedback fact table; on disk it is partitioned by batch_id, and rows loaded
# before batch tracking have a NULL batch_id.
FEEDBACK_FACT_DDL = (
    "feedback_id bigint, date_id int, user_id string, input_release_id bigint, "
    "feedback string, recommendation_rank bigint, would_recommend_to_friend_rank bigint, "
    "purchased int, added_to_wantlist int, familiarity string, shared_with_friends int, "
    "recommendation_relevance string, device_type string, device_os string, "
    "device_browser string, session_duration bigint, n_clicks bigint, "
    "n_recs_purchased bigint, n_recs_added_in_wantlist bigint, batch_id string"
)
FEEDBACK_FACT = _struct(FEEDBACK_FACT_DDL)
FACT_COLUMNS = [f.name for f in FEEDBACK_FACT.fields]

# Type-1 user dimension; all eight columns, the two dates included.
USER_DIM_DDL = (
    "user_id string, username string, email string, age bigint, country string, "
    "city string, first_interaction_date date, latest_interaction_date date"
)
USER_DIM = _struct(USER_DIM_DDL)
USER_COLUMNS = [f.name for f in USER_DIM.fields]

RAW_RELEASE_DDL = (
    "release_id bigint, catno string, release_title string, genre array<string>, "
    "styles array<string>, country string, label_name string, release_year string, "
    "is_master_release boolean, artist_name array<string>, have double, want double, "
    "avg_rating double, ratings double, low double, median double, high double, "
    "want_to_have_ratio double, video_count bigint"
)
RAW_RELEASE = _struct(RAW_RELEASE_DDL)

RELEASE_META_DDL = (
    "release_id bigint, catno string, release_title string, country string, "
    "label_name string, release_year int, artist_name string, have double, want double, "
    "avg_rating double, ratings double, low double, median double, high double, "
    "want_to_have_ratio double, video_count bigint"
)
RELEASE_META = _struct(RELEASE_META_DDL)
RELEASE_META_COLUMNS = [f.name for f in RELEASE_META.fields]

STYLES_DIM = _struct("style string, style_id bigint")
RELEASE_STYLES_BRIDGE = _struct("release_id bigint, style_id bigint")

DATE_DIM = _struct(
    "date_id int, date date, year int, quarter int, month int, day int, week int, "
    "day_of_week int, is_weekend int"
)

PLACE_NAMES = _struct("country string, city string")

# What a load says of a user: the profile in one of its batches, the date of the
# interaction it comes from, and the first and latest calendar date of the facts there.
USER_CHANGES = _struct(
    "user_id string, username string, email string, age bigint, country string, city string, "
    "own_date date, first_date date, latest_date date, batch_id string"
)
# Sums over the facts of a batch: of all by device and relevance, and by release and user.
# _n_ counts the values that _sum_ adds up.
FACT_TOTALS = _struct(
    "subject string, device_type string, device_os string, recommendation_relevance string, "
    "input_release_id bigint, user_id string, _rows bigint, _purchased bigint, _wantlist bigint, "
    "_several bigint, _several_items bigint, _sum_recommendation_rank bigint, _n_recommendation_rank bigint, "
    "_sum_would_recommend_to_friend_rank bigint, _n_would_recommend_to_friend_rank bigint, "
    "_sum_session_duration bigint, _n_session_duration bigint, _sum_n_clicks bigint, _n_n_clicks bigint, "
    "_sum_n_recs_purchased bigint, _n_n_recs_purchased bigint, _sum_n_recs_added_in_wantlist bigint, "
    "_n_n_recs_added_in_wantlist bigint, _sum_shared_with_friends bigint, _n_shared_with_friends bigint, batch_id string"
)
# Which load counts for which batch of which table.
LOAD_LOG = _struct("load bigint, table_name string, batch_id string, has_rows boolean, highest_id bigint")
# Landed files as last read, and their cleaned events with the file each comes from.
LANDED_FILES = _struct("file_name string, size bigint, modified timestamp, raw_rows bigint, damaged boolean, batch_id string")
LANDED_EVENTS = StructType([*STAGED_FEEDBACK.fields[:-1], *_struct("file_name string, damaged boolean, is_event boolean, batch_id string").fields])

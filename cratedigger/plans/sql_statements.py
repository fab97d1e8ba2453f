"""Plain SQL statements of what the jobs return, written for DuckDB over the
same tables registered as views under their table names.

They are independent restatements used to check the Spark jobs: each one
derives its answer from the raw tables with ordinary SQL, so a disagreement
points at a bug in one side or the other.
"""

from __future__ import annotations

from cratedigger.functions.expressions import WHITESPACE

# The white-space set of ``strip`` as a DuckDB expression.
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _nz(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN lower({s}) IN ('', 'n/a', 'none') THEN NULL ELSE {s} END)"


def _title(x: str) -> str:
    pieces = f"regexp_extract_all({x}, '([\\p{{L}}\\p{{N}}]*[^\\p{{L}}\\p{{N}}]?)', 1)"
    return f"array_to_string(list_transform({pieces}, lambda p: upper(p[1]) || lower(p[2:])), '')"


def _uint(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS BIGINT) <= 4294967295 THEN TRY_CAST({x} AS BIGINT) END)"


def _yes_no(x: str) -> str:
    return f"(CASE lower({x}) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::INTEGER"


def _ts(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
        f"THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%SZ') END)"
    )


def _release_id(url: str) -> str:
    last = f"string_split({url}, '/')[-1]"
    return f"(CASE WHEN regexp_full_match({last}, '[0-9]+') THEN TRY_CAST({last} AS BIGINT) END)"


def _pct(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) > 0 THEN ((20000 * ({n}) + ({d})) // (2 * ({d}))) / 100.0 END)"


def _mean2(total: str, count: str, divisor: int = 1) -> str:
    d = f"(({count}) * {divisor})"
    return f"(CASE WHEN {d} > 0 THEN ((200 * ({total}) + {d}) // (2 * {d})) / 100.0 END)"


# Cleaned, per-batch deduplicated events (the staged layout).
CLEAN_FEEDBACK_CTE = f"""
clean_rows AS (
  SELECT
    {_nz('username')} AS username,
    {_nz('email')} AS email,
    {_nz('user_id')} AS user_id,
    {_uint(_nz('age'))} AS age,
    {_nz('feedback')} AS feedback,
    {_nz('input_url')} AS input_url,
    {_uint(_nz('recommendation_rank'))} AS recommendation_rank,
    {_uint(_nz('would_recommend_to_friend_rank'))} AS would_recommend_to_friend_rank,
    {_yes_no(_nz('purchased_status'))} AS purchased,
    {_yes_no(_nz('added_to_wantlist_status'))} AS added_to_wantlist,
    {_nz('familiarity')} AS familiarity,
    {_yes_no(_nz('shared_with_friends'))} AS shared_with_friends,
    {_nz('recommendation_relevance')} AS recommendation_relevance,
    {_ts(_nz('interaction_timestamp'))} AS interaction_timestamp,
    {_title(_nz('location_country'))} AS country,
    {_title(_nz('location_city'))} AS city,
    {_title(_nz('device_type'))} AS device_type,
    {_nz('device_os')} AS device_os,
    {_title(_nz('device_browser'))} AS device_browser,
    {_nz('session_id')} AS session_id,
    session_duration,
    n_clicks,
    purchased_count AS n_recs_purchased,
    added_to_wantlist_count AS n_recs_added_in_wantlist,
    batch_id,
    file_name
  FROM feedback_logs
),
clean AS (
  SELECT * EXCLUDE (file_name) FROM clean_rows
  QUALIFY row_number() OVER (
    PARTITION BY batch_id, session_id, user_id, interaction_timestamp, email
    ORDER BY file_name, username, age, feedback, input_url) = 1
)"""

CLEAN_FEEDBACK_SQL = f"WITH {CLEAN_FEEDBACK_CTE}\nSELECT * FROM clean"

STAGE_FEEDBACK_BATCH_SQL = f"""WITH {CLEAN_FEEDBACK_CTE.replace("FROM feedback_logs", "FROM feedback_logs WHERE batch_id = (SELECT max(batch_id) FROM feedback_logs) AND file_name LIKE '%json'")}
SELECT * FROM clean"""

CALENDAR_CTE = """
date_dim AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(weekofyear(d) AS INTEGER) AS week, CAST(isodow(d) AS INTEGER) AS day_of_week,
         CAST(CASE WHEN isodow(d) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
  FROM (SELECT CAST(DATE '2024-12-24' + INTERVAL (i) DAY AS DATE) AS d FROM range(365) t(i))
)"""


def _new_facts_cte(batch_filter: str) -> str:
    """Facts of the selected batches with dense ids above the fact history."""
    time_hash = "CAST(('0x' || substr(md5(coalesce(strftime(interaction_timestamp, '%Y-%m-%d %H:%M:%S'), '')), 1, 5)) AS BIGINT)"
    return f"""
picked AS (
  SELECT * FROM clean WHERE {batch_filter}
  QUALIFY row_number() OVER (
    PARTITION BY batch_id, user_id, interaction_timestamp, CASE WHEN user_id IS NULL THEN session_id END
    ORDER BY session_id NULLS LAST, email NULLS LAST) = 1
),
new_facts AS (
  SELECT
    CAST((SELECT coalesce(max(feedback_id), 0) FROM fact_history) + row_number() OVER (
      ORDER BY batch_id, {time_hash}, user_id NULLS LAST, interaction_timestamp NULLS LAST, session_id NULLS LAST) AS BIGINT) AS feedback_id,
    CAST(strftime(interaction_timestamp, '%Y%m%d') AS INTEGER) AS date_id,
    user_id,
    {_release_id('input_url')} AS input_release_id,
    feedback, recommendation_rank, would_recommend_to_friend_rank, purchased, added_to_wantlist,
    familiarity, shared_with_friends, recommendation_relevance, device_type, device_os, device_browser,
    session_duration, n_clicks, n_recs_purchased, n_recs_added_in_wantlist, batch_id,
    interaction_timestamp, session_id, email, username, age, country, city
  FROM picked
)"""


_FACT_SELECT = """feedback_id, date_id, user_id, input_release_id, feedback, recommendation_rank,
  would_recommend_to_friend_rank, purchased, added_to_wantlist, familiarity, shared_with_friends,
  recommendation_relevance, device_type, device_os, device_browser, session_duration, n_clicks,
  n_recs_purchased, n_recs_added_in_wantlist"""

_LATEST = "(SELECT max(batch_id) FROM feedback_logs)"

LOAD_FEEDBACK_BATCH_SQL = f"""WITH {CLEAN_FEEDBACK_CTE.replace("FROM feedback_logs", "FROM feedback_logs WHERE file_name LIKE '%json'")},
{_new_facts_cte(f"batch_id = {_LATEST}")}
SELECT {_FACT_SELECT}, batch_id FROM new_facts"""

LOAD_ALL_FEEDBACK_SQL = f"""WITH {CLEAN_FEEDBACK_CTE.replace("FROM feedback_logs", "FROM feedback_logs WHERE file_name LIKE '%json'")},
{_new_facts_cte("batch_id IS NOT NULL")}
SELECT {_FACT_SELECT}, CAST(NULL AS VARCHAR) AS batch_id FROM fact_history
UNION ALL
SELECT {_FACT_SELECT}, batch_id FROM new_facts"""


def _user_merge_sql(batch_filter: str) -> str:
    return f"""WITH {CLEAN_FEEDBACK_CTE.replace("FROM feedback_logs", "FROM feedback_logs WHERE file_name LIKE '%json'")},
{CALENDAR_CTE},
{_new_facts_cte(batch_filter)},
all_facts AS (
  SELECT user_id, date_id FROM fact_history UNION ALL SELECT user_id, date_id FROM new_facts
),
span AS (
  SELECT user_id, min(d.date) AS first_d, max(d.date) AS last_d
  FROM all_facts f JOIN date_dim d USING (date_id) WHERE user_id IS NOT NULL GROUP BY user_id
),
profile AS (
  SELECT * FROM clean WHERE user_id IS NOT NULL AND {batch_filter}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC, interaction_timestamp DESC NULLS LAST,
                                                        session_id NULLS LAST, email NULLS LAST) = 1
),
source AS (
  SELECT p.user_id, p.username, p.email, p.age, p.country, p.city,
         coalesce(s.first_d, CAST(p.interaction_timestamp AS DATE)) AS first_interaction_date,
         coalesce(s.last_d, CAST(p.interaction_timestamp AS DATE)) AS latest_interaction_date
  FROM profile p LEFT JOIN span s USING (user_id)
)
SELECT
  u.user_id,
  CASE WHEN s.user_id IS NOT NULL THEN s.username ELSE u.username END AS username,
  CASE WHEN s.user_id IS NOT NULL THEN s.email ELSE u.email END AS email,
  CASE WHEN s.user_id IS NOT NULL THEN s.age ELSE u.age END AS age,
  CASE WHEN s.user_id IS NOT NULL THEN s.country ELSE u.country END AS country,
  CASE WHEN s.user_id IS NOT NULL THEN s.city ELSE u.city END AS city,
  CASE WHEN s.user_id IS NOT NULL THEN s.first_interaction_date ELSE u.first_interaction_date END AS first_interaction_date,
  CASE WHEN s.user_id IS NOT NULL THEN s.latest_interaction_date ELSE u.latest_interaction_date END AS latest_interaction_date
FROM user_snapshot u LEFT JOIN source s ON u.user_id = s.user_id
UNION ALL
SELECT * FROM source WHERE user_id NOT IN (SELECT user_id FROM user_snapshot WHERE user_id IS NOT NULL)"""


UPSERT_USER_DIM_SQL = _user_merge_sql(f"batch_id = {_LATEST}")
REFRESH_USER_DIM_SQL = _user_merge_sql("batch_id IS NOT NULL")

BATCH_FILE_INVENTORY_SQL = """
SELECT batch_id, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM feedback_logs GROUP BY batch_id"""

# --------------------------------------------------------------------------- catalog

RELEASE_META_CTE = f"""
release_meta AS (
  SELECT
    release_id,
    nullif({_strip('catno')}, '') AS catno,
    nullif({_strip('release_title')}, '') AS release_title,
    nullif({_strip('country')}, '') AS country,
    nullif({_strip('label_name')}, '') AS label_name,
    CAST(CASE WHEN regexp_full_match({_strip('release_year')}, '[0-9]{{4}}')
              AND CAST({_strip('release_year')} AS INTEGER) BETWEEN 1900 AND 2025
         THEN CAST({_strip('release_year')} AS INTEGER) END AS INTEGER) AS release_year,
    nullif({_strip("array_to_string(list_filter(artist_name, lambda a: a IS NOT NULL), '/ ')")}, '') AS artist_name,
    CASE WHEN have >= 0 THEN have END AS have,
    CASE WHEN want >= 0 THEN want END AS want,
    CASE WHEN avg_rating >= 0 THEN avg_rating END AS avg_rating,
    CASE WHEN ratings >= 0 THEN ratings END AS ratings,
    CASE WHEN low >= 0 THEN low END AS low,
    CASE WHEN median >= 0 THEN median END AS median,
    CASE WHEN high >= 0 THEN high END AS high,
    CASE WHEN want_to_have_ratio >= 0 THEN want_to_have_ratio END AS want_to_have_ratio,
    CASE WHEN video_count >= 0 THEN video_count END AS video_count
  FROM release_catalog
)"""

RELEASE_META_DIM_SQL = f"WITH {RELEASE_META_CTE}\nSELECT * FROM release_meta"

STYLES_CTE = f"""
style_items AS (
  SELECT release_id, {_strip('s')} AS style
  FROM (SELECT release_id, unnest(styles) AS s FROM release_catalog)
  WHERE s IS NOT NULL AND {_strip('s')} <> ''
),
styles_dim AS (
  SELECT style, CAST(row_number() OVER (ORDER BY CAST(style AS BLOB)) - 1 AS BIGINT) AS style_id
  FROM (SELECT DISTINCT style FROM style_items)
),
bridge AS (
  SELECT DISTINCT i.release_id, s.style_id FROM style_items i JOIN styles_dim s USING (style)
)"""

STYLES_DIM_SQL = f"WITH {STYLES_CTE}\nSELECT style, style_id FROM styles_dim"
RELEASE_STYLES_BRIDGE_SQL = f"WITH {STYLES_CTE}\nSELECT release_id, style_id FROM bridge"

RELEASE_ID_LIST_SQL = "SELECT DISTINCT release_id FROM release_catalog WHERE release_id IS NOT NULL"

DUPLICATE_RELEASES_SQL = """
SELECT release_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM release_catalog GROUP BY ALL)
GROUP BY release_id HAVING sum(n) >= 2"""

STYLE_COOCCURRENCE_SQL = f"""WITH {STYLES_CTE},
links AS (SELECT b.release_id, s.style FROM bridge b JOIN styles_dim s USING (style_id))
SELECT a.style AS style_a, b.style AS style_b, count(DISTINCT a.release_id) AS n_releases
FROM links a JOIN links b ON a.release_id = b.release_id AND CAST(a.style AS BLOB) < CAST(b.style AS BLOB)
GROUP BY 1, 2"""

LABEL_CATALOG_SUMMARY_SQL = f"""WITH {RELEASE_META_CTE}
SELECT label_name, count(*) AS n_rows, count(DISTINCT release_id) AS n_releases,
       sum(have) AS total_have, sum(want) AS total_want, avg(avg_rating) AS avg_rating,
       min(release_year) AS earliest_year, max(release_year) AS latest_year
FROM release_meta GROUP BY label_name"""

RELEASES_BY_DECADE_STYLE_SQL = f"""WITH {RELEASE_META_CTE}, {STYLES_CTE}
SELECT CAST(floor(r.release_year / 10) * 10 AS INTEGER) AS decade, s.style, count(DISTINCT r.release_id) AS n_releases
FROM release_meta r JOIN bridge b USING (release_id) JOIN styles_dim s USING (style_id)
GROUP BY 1, 2"""

# --------------------------------------------------------------------------- fact reports

CONVERSION_RATES_SQL = f"""
SELECT total_sessions, purchased_sessions, {_pct('purchased_sessions', 'total_sessions')} AS purchase_rate,
       added_to_wantlist_sessions, {_pct('added_to_wantlist_sessions', 'total_sessions')} AS added_to_wantlist_rate
FROM (
  SELECT count(*) AS total_sessions,
         CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) AS purchased_sessions,
         CAST(sum(CASE WHEN added_to_wantlist = 1 THEN 1 ELSE 0 END) AS BIGINT) AS added_to_wantlist_sessions
  FROM fact_history
)"""

MULTI_ITEM_PURCHASE_SESSIONS_SQL = """
SELECT device_type, device_os, avg(n_recs_purchased) AS avg_items_purchased, count(*) AS number_of_sessions
FROM fact_history WHERE purchased = 1 AND n_recs_purchased > 1
GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS FIRST, 2 NULLS FIRST"""

RECOMMENDATION_RELEVANCE_SQL = """
SELECT recommendation_relevance, count(*) AS cnt, CAST(sum(n_recs_purchased) AS BIGINT) AS total_recs_purchased,
       CAST(sum(n_recs_added_in_wantlist) AS BIGINT) AS total_adds_to_wantlist, avg(session_duration) AS avg_session_duration
FROM fact_history GROUP BY 1"""

STATS_RELEASE_LABEL_SQL = f"""WITH {RELEASE_META_CTE}
SELECT r.label_name, avg(f.recommendation_rank) AS avg_recommendation_rank,
       avg(f.would_recommend_to_friend_rank) AS avg_would_recommend_to_friend_rank,
       avg(f.session_duration) AS avg_session_duration, count(*) AS cnt
FROM fact_history f JOIN release_meta r ON f.input_release_id = r.release_id
GROUP BY 1 ORDER BY cnt DESC, 1 NULLS FIRST"""

STATS_RELEASE_STYLE_SQL = f"""WITH {RELEASE_META_CTE}, {STYLES_CTE}
SELECT s.style, count(*) AS cnt,
       {_mean2('sum(f.recommendation_rank)', 'count(f.recommendation_rank)')} AS avg_recommendation_rank,
       avg(f.would_recommend_to_friend_rank) AS avg_recommend_to_friend_rank,
       avg(f.n_recs_purchased) AS average_recs_purchased,
       avg(f.n_recs_added_in_wantlist) AS average_recs_added_in_wantlist
FROM fact_history f JOIN release_meta r ON f.input_release_id = r.release_id
JOIN bridge b ON b.release_id = r.release_id JOIN styles_dim s ON s.style_id = b.style_id
GROUP BY 1 ORDER BY cnt DESC, 1"""

STATS_USER_CITY_COUNTRY_SQL = f"""
SELECT u.country AS user_country, u.city AS user_city,
       {_mean2('sum(f.recommendation_rank)', 'count(f.recommendation_rank)')} AS avg_recommendation_rank,
       {_mean2('sum(f.would_recommend_to_friend_rank)', 'count(f.would_recommend_to_friend_rank)')} AS avg_would_recommend_to_friend_rank,
       {_mean2('sum(f.n_clicks)', 'count(f.n_clicks)')} AS avg_links_clicked,
       {_mean2('sum(f.session_duration)', 'count(f.session_duration)', 60)} AS avg_session_duration_minutes,
       CAST(sum(f.n_recs_purchased) AS BIGINT) AS n_recs_purchased,
       CAST(sum(f.n_recs_added_in_wantlist) AS BIGINT) AS n_recs_added_in_wantlist,
       CAST(sum(f.shared_with_friends) AS BIGINT) AS shared_with_friends_count
FROM fact_history f JOIN user_snapshot u ON f.user_id = u.user_id
GROUP BY 1, 2"""

DAILY_CONVERSION_SQL = f"""WITH {CALENDAR_CTE}
SELECT date, sessions, users, purchased_sessions, {_pct('purchased_sessions', 'sessions')} AS purchase_rate,
       wantlist_sessions, {_pct('wantlist_sessions', 'sessions')} AS wantlist_rate
FROM (
  SELECT d.date, count(*) AS sessions, count(DISTINCT f.user_id) AS users,
         CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) AS purchased_sessions,
         CAST(sum(CASE WHEN added_to_wantlist = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wantlist_sessions
  FROM fact_history f JOIN date_dim d USING (date_id) GROUP BY 1
)"""

CONVERSION_BY_WEEKDAY_WEEKEND_SQL = f"""WITH {CALENDAR_CTE}
SELECT is_weekend, sessions, {_pct('p', 'sessions')} AS purchase_rate, {_pct('w', 'sessions')} AS wantlist_rate,
       avg_session_duration
FROM (
  SELECT d.is_weekend, count(*) AS sessions,
         sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS p,
         sum(CASE WHEN added_to_wantlist = 1 THEN 1 ELSE 0 END) AS w,
         avg(session_duration) AS avg_session_duration
  FROM fact_history f JOIN date_dim d USING (date_id) GROUP BY 1
)"""

CONVERSION_BY_DEVICE_SQL = f"""
SELECT device_type, device_os, device_browser, sessions, {_pct('p', 'sessions')} AS purchase_rate,
       {_pct('w', 'sessions')} AS wantlist_rate, avg_items_purchased
FROM (
  SELECT device_type, device_os, device_browser, count(*) AS sessions,
         sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS p,
         sum(CASE WHEN added_to_wantlist = 1 THEN 1 ELSE 0 END) AS w,
         avg(CASE WHEN purchased = 1 THEN n_recs_purchased END) AS avg_items_purchased
  FROM fact_history GROUP BY 1, 2, 3
)"""

CONVERSION_ROLLUP_BY_CALENDAR_SQL = f"""WITH {CALENDAR_CTE},
j AS (SELECT d.year, d.quarter, d.month, f.purchased, f.n_recs_purchased FROM fact_history f JOIN date_dim d USING (date_id)),
parts AS (
  SELECT CAST(3 - (CASE WHEN GROUPING(year) = 1 THEN 1 ELSE 0 END) - (CASE WHEN GROUPING(quarter) = 1 THEN 1 ELSE 0 END)
              - (CASE WHEN GROUPING(month) = 1 THEN 1 ELSE 0 END) AS INTEGER) AS level,
         year, quarter, month, count(*) AS sessions,
         CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) AS purchased_sessions,
         CAST(sum(n_recs_purchased) AS BIGINT) AS items_purchased
  FROM j GROUP BY ROLLUP (year, quarter, month)
)
SELECT * FROM parts WHERE level > 0
UNION ALL
SELECT 0, NULL, NULL, NULL, count(*), CAST(coalesce(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END), 0) AS BIGINT),
       CAST(sum(n_recs_purchased) AS BIGINT) FROM j"""

USER_INTERACTION_SPAN_SQL = f"""WITH {CALENDAR_CTE}
SELECT user_id, min(d.date) AS first_interaction_date, max(d.date) AS latest_interaction_date,
       count(DISTINCT d.date) AS n_days
FROM fact_history f JOIN date_dim d USING (date_id) WHERE user_id IS NOT NULL GROUP BY 1"""

ORPHAN_RELEASE_FEEDBACK_SQL = """
SELECT input_release_id, count(*) AS n_facts, count(DISTINCT user_id) AS n_users,
       min(date_id) AS first_date_id, max(date_id) AS last_date_id
FROM fact_history f
WHERE input_release_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM release_catalog r WHERE r.release_id = f.input_release_id)
GROUP BY 1"""

FEEDBACK_WIDE_SQL = f"""WITH {CALENDAR_CTE}, {RELEASE_META_CTE}
SELECT f.feedback_id, d.date, d.is_weekend, f.user_id, u.country AS user_country, u.city AS user_city,
       f.input_release_id, r.release_title, r.label_name, r.release_year, f.feedback, f.recommendation_rank,
       f.purchased, f.n_recs_purchased
FROM fact_history f
LEFT JOIN date_dim d ON f.date_id = d.date_id
LEFT JOIN user_snapshot u ON f.user_id = u.user_id
LEFT JOIN release_meta r ON f.input_release_id = r.release_id"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS sessions,
       CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) AS purchase_sessions,
       CAST(sum(CASE WHEN added_to_wantlist = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wantlist_sessions,
       CAST(coalesce(sum(n_recs_purchased), 0) AS BIGINT) AS items_purchased,
       avg(recommendation_rank) AS avg_recommendation_rank,
       count(DISTINCT input_release_id) AS n_releases, min(date_id) AS first_date_id, max(date_id) AS last_date_id
FROM fact_history WHERE user_id IS NOT NULL GROUP BY 1"""

RELEASE_FEEDBACK_SUMMARY_SQL = """
SELECT input_release_id, count(*) AS n_facts, count(DISTINCT user_id) AS n_users,
       CAST(sum(CASE WHEN feedback IN ('like', 'strong like') THEN 1 ELSE 0 END) AS BIGINT) AS likes,
       CAST(sum(CASE WHEN feedback IN ('dislike', 'strong dislike') THEN 1 ELSE 0 END) AS BIGINT) AS dislikes,
       avg(recommendation_rank) AS avg_recommendation_rank,
       CAST(coalesce(sum(n_recs_purchased), 0) AS BIGINT) AS items_purchased,
       EXISTS (SELECT 1 FROM release_catalog r WHERE r.release_id = f.input_release_id) AS in_catalog
FROM fact_history f WHERE input_release_id IS NOT NULL GROUP BY 1"""

TOP_RELEASES_BY_PURCHASES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY items_purchased DESC, purchase_sessions DESC, input_release_id) AS INTEGER) AS rank,
       input_release_id, items_purchased, purchase_sessions
FROM (
  SELECT input_release_id, CAST(coalesce(sum(n_recs_purchased), 0) AS BIGINT) AS items_purchased,
         CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) AS purchase_sessions
  FROM fact_history WHERE input_release_id IS NOT NULL GROUP BY 1
) WHERE items_purchased > 0
ORDER BY rank LIMIT 10"""

TOP_STYLE_PER_COUNTRY_SQL = f"""WITH {RELEASE_META_CTE}, {STYLES_CTE},
per AS (
  SELECT u.country AS user_country, s.style, count(*) AS n_feedback
  FROM fact_history f JOIN user_snapshot u ON f.user_id = u.user_id
  JOIN release_meta r ON f.input_release_id = r.release_id
  JOIN bridge b ON b.release_id = r.release_id JOIN styles_dim s ON s.style_id = b.style_id
  GROUP BY 1, 2
)
SELECT user_country, style, n_feedback, n_feedback / sum(n_feedback) OVER (PARTITION BY user_country) AS share
FROM per
QUALIFY row_number() OVER (PARTITION BY user_country ORDER BY n_feedback DESC, CAST(style AS BLOB)) = 1"""

FEEDBACK_MIX_BY_RELEVANCE_SQL = """
SELECT recommendation_relevance, feedback, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY recommendation_relevance) AS share
FROM fact_history GROUP BY 1, 2"""

SESSION_LENGTH_BUCKETS_SQL = f"""
SELECT minute, sessions, avg_clicks, {_pct('p', 'sessions')} AS purchase_rate
FROM (
  SELECT CAST(floor(session_duration / 60) AS BIGINT) AS minute, count(*) AS sessions, avg(n_clicks) AS avg_clicks,
         sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS p
  FROM fact_history GROUP BY 1
)"""

FAMILIARITY_EFFECT_SQL = f"""
SELECT familiarity, sessions, {_pct('p', 'sessions')} AS purchase_rate, {_pct('s', 'sessions')} AS share_rate,
       avg_recommendation_rank, avg_friend_rank
FROM (
  SELECT familiarity, count(*) AS sessions,
         sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS p,
         sum(CASE WHEN shared_with_friends = 1 THEN 1 ELSE 0 END) AS s,
         avg(recommendation_rank) AS avg_recommendation_rank, avg(would_recommend_to_friend_rank) AS avg_friend_rank
  FROM fact_history GROUP BY 1
)"""

RETURNING_USERS_BY_DAY_SQL = f"""WITH {CALENDAR_CTE},
active AS (SELECT DISTINCT f.user_id, d.date FROM fact_history f JOIN date_dim d USING (date_id) WHERE f.user_id IS NOT NULL),
firsts AS (SELECT user_id, min(date) AS first_date FROM active GROUP BY 1)
SELECT a.date, count(*) AS active_users, CAST(sum(CASE WHEN a.date = f.first_date THEN 1 ELSE 0 END) AS BIGINT) AS new_users,
       count(*) - CAST(sum(CASE WHEN a.date = f.first_date THEN 1 ELSE 0 END) AS BIGINT) AS returning_users
FROM active a JOIN firsts f USING (user_id) GROUP BY 1"""

WEEKLY_RETENTION_COHORTS_SQL = f"""WITH {CALENDAR_CTE},
weeks AS (
  SELECT DISTINCT f.user_id, CAST(date_trunc('week', d.date) AS DATE) AS week
  FROM fact_history f JOIN date_dim d USING (date_id) WHERE f.user_id IS NOT NULL
),
cohort AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users, s.cohort_size
FROM weeks w JOIN cohort c USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY 1, 2, 4"""

# --------------------------------------------------------------------------- log audits

_FIELDS = (
    "username", "email", "user_id", "location_country", "location_city", "device_type", "device_os",
    "device_browser", "age", "feedback", "input_url", "recommendation_rank", "would_recommend_to_friend_rank",
    "session_id", "purchased_status", "added_to_wantlist_status", "familiarity", "shared_with_friends",
    "recommendation_relevance", "interaction_timestamp",
)


def _invalid_sql(f: str) -> str:
    v = _nz(f)
    if f in ("age", "recommendation_rank", "would_recommend_to_friend_rank"):
        return f"({v} IS NOT NULL AND {_uint(v)} IS NULL)"
    if f in ("shared_with_friends", "purchased_status", "added_to_wantlist_status"):
        return f"({v} IS NOT NULL AND lower({v}) NOT IN ('yes', 'no'))"
    if f == "interaction_timestamp":
        return f"({v} IS NOT NULL AND {_ts(v)} IS NULL)"
    return "FALSE"


FEEDBACK_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, count(*) AS n_rows,
       CAST(sum(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null,
       CAST(sum(CASE WHEN {f} IS NOT NULL AND {_nz(f)} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_sentinel,
       CAST(sum(CASE WHEN {_invalid_sql(f)} THEN 1 ELSE 0 END) AS BIGINT) AS n_invalid
FROM feedback_logs"""
    for f in _FIELDS
)

QUARANTINE_BAD_EVENTS_SQL = f"""WITH {CLEAN_FEEDBACK_CTE},
r AS (
  SELECT batch_id, session_id, user_id, interaction_timestamp, email,
    list_filter([
      CASE WHEN user_id IS NULL THEN 'no_user' END,
      CASE WHEN interaction_timestamp IS NULL THEN 'bad_timestamp' END,
      CASE WHEN {_release_id('input_url')} IS NULL THEN 'bad_release' END,
      CASE WHEN recommendation_rank IS NULL OR would_recommend_to_friend_rank IS NULL
                OR recommendation_rank > 5 OR would_recommend_to_friend_rank > 5 THEN 'bad_rank' END,
      CASE WHEN purchased IS NULL OR added_to_wantlist IS NULL OR shared_with_friends IS NULL THEN 'bad_flag' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM clean
)
SELECT * FROM r WHERE len(reasons) > 0"""

DUPLICATE_EVENTS_REPORT_SQL = f"""WITH {CLEAN_FEEDBACK_CTE},
raw_counts AS (
  SELECT batch_id, CAST(sum(n) AS BIGINT) AS raw_rows, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS n FROM feedback_logs GROUP BY ALL) GROUP BY batch_id
),
firsts AS (SELECT session_id, min(batch_id) AS first_batch FROM clean WHERE session_id IS NOT NULL GROUP BY 1),
staged AS (
  SELECT c.batch_id, count(*) AS staged_rows,
         CAST(sum(CASE WHEN c.batch_id > f.first_batch THEN 1 ELSE 0 END) AS BIGINT) AS redelivered
  FROM clean c LEFT JOIN firsts f USING (session_id) GROUP BY 1
)
SELECT r.batch_id, r.raw_rows, r.raw_rows - r.distinct_rows AS exact_copies,
       coalesce(s.staged_rows, 0) AS staged_rows, coalesce(s.redelivered, 0) AS redelivered
FROM raw_counts r LEFT JOIN staged s USING (batch_id)"""

LATE_EVENTS_REPORT_SQL = f"""WITH {CLEAN_FEEDBACK_CTE},
t AS (
  SELECT batch_id, interaction_timestamp,
         epoch(strptime(batch_id, '%Y%m%d%H')) - epoch(interaction_timestamp) AS lag
  FROM clean
)
SELECT batch_id, count(*) AS events,
       CAST(sum(CASE WHEN interaction_timestamp IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_time,
       CAST(coalesce(sum(CASE WHEN lag > 3600 THEN 1 ELSE 0 END), 0) AS BIGINT) AS late_events,
       CAST(max(CASE WHEN lag > 3600 THEN floor(lag / 3600) END) AS BIGINT) AS max_late_hours,
       CAST(coalesce(sum(CASE WHEN lag < -3600 THEN 1 ELSE 0 END), 0) AS BIGINT) AS future_events
FROM t GROUP BY 1"""

HOURLY_EVENT_COUNTS_SQL = f"""WITH {CLEAN_FEEDBACK_CTE}
SELECT date_trunc('hour', interaction_timestamp) AS hour_start, count(*) AS events,
       count(DISTINCT user_id) AS users, CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) AS purchases
FROM clean WHERE interaction_timestamp IS NOT NULL GROUP BY 1"""

USER_PROFILE_CHANGES_SQL = f"""WITH {CLEAN_FEEDBACK_CTE},
newest AS (
  SELECT * FROM clean WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY interaction_timestamp DESC NULLS LAST,
                                                        session_id NULLS LAST, email NULLS LAST,
                                                        -- copies of one event in several batches: the lowest profile
                                                        username NULLS FIRST, age NULLS FIRST, country NULLS FIRST, city NULLS FIRST) = 1
),
j AS (
  SELECT u.user_id,
    list_filter([
      CASE WHEN u.username IS DISTINCT FROM n.username THEN 'username' END,
      CASE WHEN u.email IS DISTINCT FROM n.email THEN 'email' END,
      CASE WHEN u.age IS DISTINCT FROM n.age THEN 'age' END,
      CASE WHEN u.country IS DISTINCT FROM n.country THEN 'country' END,
      CASE WHEN u.city IS DISTINCT FROM n.city THEN 'city' END
    ], lambda x: x IS NOT NULL) AS changed,
    u.country AS old_country, n.country AS new_country, u.city AS old_city, n.city AS new_city
  FROM user_snapshot u JOIN newest n ON u.user_id = n.user_id
)
SELECT * FROM j WHERE len(changed) > 0"""

STREAM_DEVICE_TOTALS_SQL = f"""WITH {CLEAN_FEEDBACK_CTE}
SELECT device_type, count(*) AS events,
       CAST(sum(CASE WHEN purchased = 1 THEN 1 ELSE 0 END) AS BIGINT) AS purchases,
       CAST(sum(CASE WHEN added_to_wantlist = 1 THEN 1 ELSE 0 END) AS BIGINT) AS wantlist_adds,
       CAST(coalesce(sum(n_recs_purchased), 0) AS BIGINT) AS items_purchased
FROM clean GROUP BY 1"""

STREAM_DEDUP_EVENTS_SQL = f"""WITH {CLEAN_FEEDBACK_CTE}
SELECT session_id, user_id, interaction_timestamp, email, min(batch_id) AS first_batch_id,
       count(DISTINCT batch_id) AS deliveries
FROM clean GROUP BY 1, 2, 3, 4"""

WRITE_FEEDBACK_JSON_SQL = """
SELECT * EXCLUDE (file_name) FROM feedback_logs"""


USER_STYLE_TASTE_SQL = f"""WITH {STYLES_CTE},
likes AS (
  SELECT user_id, style, count(*) AS likes
  FROM fact_history JOIN bridge ON input_release_id = bridge.release_id JOIN styles_dim USING (style_id)
  WHERE feedback IN ('like', 'strong like') AND user_id IS NOT NULL
  GROUP BY ALL
)
SELECT user_id, style, likes, likes / sum(likes) OVER (PARTITION BY user_id) AS share,
  (likes / sum(likes) OVER (PARTITION BY user_id)) / (sum(likes) OVER (PARTITION BY style) / sum(likes) OVER ()) AS lift
FROM likes"""

BATCH_ANOMALY_REPORT_SQL = f"""WITH {CLEAN_FEEDBACK_CTE},
per AS (
  SELECT batch_id, count(*)::DOUBLE AS events, count_if(user_id IS NULL) / count(*) AS no_user_share,
    count_if(interaction_timestamp IS NULL) / count(*) AS no_time_share, count_if(purchased = 1) / count(*) AS purchase_share
  FROM clean GROUP BY batch_id
),
long AS (UNPIVOT per ON events, no_user_share, no_time_share, purchase_share INTO NAME measure VALUE value),
framed AS (
  SELECT *, count(*) OVER w AS n, avg(value) OVER w AS m, stddev_samp(value) OVER w AS d
  FROM long WINDOW w AS (PARTITION BY measure ORDER BY batch_id ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT batch_id, measure, value, CASE WHEN n = 14 THEN m END AS mean, CASE WHEN n = 14 THEN d END AS deviation,
  n = 14 AND abs(value - m) > 3 * d AS is_outlier
FROM framed"""

RECOVER_MISSING_USERS_SQL = f"""WITH {CLEAN_FEEDBACK_CTE},
people AS (SELECT user_id, email, username FROM clean UNION ALL SELECT user_id, email, username FROM user_snapshot),
by_email AS (
  SELECT lower({_strip('email')}) AS e, min(user_id) AS e_user, count(DISTINCT user_id) AS e_n
  FROM people WHERE email IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
),
by_name AS (
  SELECT lower({_strip('username')}) AS u, min(user_id) AS u_user, count(DISTINCT user_id) AS u_n
  FROM people WHERE username IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
)
SELECT batch_id, session_id, interaction_timestamp, email,
  CASE WHEN e_n = 1 THEN e_user WHEN e_n IS NULL AND u_n = 1 THEN u_user END AS found_user_id,
  CASE WHEN e_n = 1 THEN 'email' WHEN e_n > 1 THEN 'ambiguous' WHEN u_n = 1 THEN 'username'
    WHEN u_n > 1 THEN 'ambiguous' ELSE 'none' END AS matched_by
FROM clean LEFT JOIN by_email ON lower({_strip('email')}) = e LEFT JOIN by_name ON lower({_strip('username')}) = u
WHERE user_id IS NULL"""


def _unique_sql(name: str, table: str, key: str) -> str:
    return f"""SELECT '{name}' AS check_name, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS n_violations
FROM (SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key})"""


def _facts_sql(name: str, broken: str, looked_at: str = "true") -> str:
    return f"SELECT '{name}', count(*), count_if(coalesce({broken}, false)) FROM facts WHERE {looked_at}"


CHECK_STAR_SCHEMA_SQL = f"""WITH {CALENDAR_CTE}, {RELEASE_META_CTE},
facts AS ({LOAD_ALL_FEEDBACK_SQL}), users AS ({REFRESH_USER_DIM_SQL})
""" + "\nUNION ALL\n".join([
    _unique_sql("unique_feedback_id", "facts", "feedback_id"),
    _unique_sql("unique_user_id", "users", "user_id"),
    _unique_sql("unique_release_id", "release_meta", "release_id"),
    _facts_sql("fact_user", "user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)", "user_id IS NOT NULL"),
    _facts_sql("fact_date", "date_id NOT IN (SELECT date_id FROM date_dim)", "date_id IS NOT NULL"),
    _facts_sql("fact_release", "input_release_id NOT IN (SELECT release_id FROM release_meta WHERE release_id IS NOT NULL)", "input_release_id IS NOT NULL"),
    _facts_sql("no_user", "user_id IS NULL"),
    _facts_sql("no_date", "date_id IS NULL"),
    _facts_sql("no_release", "input_release_id IS NULL"),
    _facts_sql("rank_range", "coalesce(recommendation_rank > 5, false) OR coalesce(would_recommend_to_friend_rank > 5, false)"),
    _facts_sql("purchase_count", "purchased = 1 AND n_recs_purchased = 0 OR purchased = 0 AND n_recs_purchased > 0"),
    _facts_sql("wantlist_count", "added_to_wantlist = 1 AND n_recs_added_in_wantlist = 0 OR added_to_wantlist = 0 AND n_recs_added_in_wantlist > 0"),
])


def statements() -> dict[str, str]:
    """Query name -> SQL text."""
    return {
        "user_style_taste": USER_STYLE_TASTE_SQL,
        "batch_anomaly_report": BATCH_ANOMALY_REPORT_SQL,
        "recover_missing_users": RECOVER_MISSING_USERS_SQL,
        "check_star_schema": CHECK_STAR_SCHEMA_SQL,
        "clean_feedback": CLEAN_FEEDBACK_SQL,
        "stage_feedback_batch": STAGE_FEEDBACK_BATCH_SQL,
        "load_feedback_batch": LOAD_FEEDBACK_BATCH_SQL,
        "load_all_feedback": LOAD_ALL_FEEDBACK_SQL,
        "refresh_user_dim": REFRESH_USER_DIM_SQL,
        "upsert_user_dim": UPSERT_USER_DIM_SQL,
        "batch_file_inventory": BATCH_FILE_INVENTORY_SQL,
        "release_meta_dim": RELEASE_META_DIM_SQL,
        "styles_dim": STYLES_DIM_SQL,
        "release_styles_bridge": RELEASE_STYLES_BRIDGE_SQL,
        "release_id_list": RELEASE_ID_LIST_SQL,
        "duplicate_releases": DUPLICATE_RELEASES_SQL,
        "style_cooccurrence": STYLE_COOCCURRENCE_SQL,
        "label_catalog_summary": LABEL_CATALOG_SUMMARY_SQL,
        "releases_by_decade_style": RELEASES_BY_DECADE_STYLE_SQL,
        "conversion_rates": CONVERSION_RATES_SQL,
        "multi_item_purchase_sessions": MULTI_ITEM_PURCHASE_SESSIONS_SQL,
        "recommendation_relevance": RECOMMENDATION_RELEVANCE_SQL,
        "stats_release_label": STATS_RELEASE_LABEL_SQL,
        "stats_release_style": STATS_RELEASE_STYLE_SQL,
        "stats_user_city_country": STATS_USER_CITY_COUNTRY_SQL,
        "daily_conversion": DAILY_CONVERSION_SQL,
        "conversion_by_weekday_weekend": CONVERSION_BY_WEEKDAY_WEEKEND_SQL,
        "conversion_by_device": CONVERSION_BY_DEVICE_SQL,
        "conversion_rollup_by_calendar": CONVERSION_ROLLUP_BY_CALENDAR_SQL,
        "user_interaction_span": USER_INTERACTION_SPAN_SQL,
        "orphan_release_feedback": ORPHAN_RELEASE_FEEDBACK_SQL,
        "feedback_wide": FEEDBACK_WIDE_SQL,
        "user_activity_summary": USER_ACTIVITY_SUMMARY_SQL,
        "release_feedback_summary": RELEASE_FEEDBACK_SUMMARY_SQL,
        "top_releases_by_purchases": TOP_RELEASES_BY_PURCHASES_SQL,
        "top_style_per_country": TOP_STYLE_PER_COUNTRY_SQL,
        "feedback_mix_by_relevance": FEEDBACK_MIX_BY_RELEVANCE_SQL,
        "session_length_buckets": SESSION_LENGTH_BUCKETS_SQL,
        "familiarity_effect": FAMILIARITY_EFFECT_SQL,
        "returning_users_by_day": RETURNING_USERS_BY_DAY_SQL,
        "weekly_retention_cohorts": WEEKLY_RETENTION_COHORTS_SQL,
        "feedback_quality_report": FEEDBACK_QUALITY_REPORT_SQL,
        "quarantine_bad_events": QUARANTINE_BAD_EVENTS_SQL,
        "duplicate_events_report": DUPLICATE_EVENTS_REPORT_SQL,
        "late_events_report": LATE_EVENTS_REPORT_SQL,
        "hourly_event_counts": HOURLY_EVENT_COUNTS_SQL,
        "user_profile_changes": USER_PROFILE_CHANGES_SQL,
        "write_feedback_json": WRITE_FEEDBACK_JSON_SQL,
        "stream_user_dim": REFRESH_USER_DIM_SQL,
        "stream_hourly_event_counts": HOURLY_EVENT_COUNTS_SQL,
        "stream_device_totals": STREAM_DEVICE_TOTALS_SQL,
        "stream_dedup_events": STREAM_DEDUP_EVENTS_SQL,
    }

"""DuckDB reference SQL for the queries in :mod:`reviewlake.queries.lake`."""

from reviewlake.queries.inputs_sql import (
    ARCHIVED_REVIEWS,
    HAS_REQUIRED_FIELDS,
    FIELD_NAMES,
    FIELDS,
    TIEBREAK_ORDER,
    IN_HISTORY,
    INT_RATING,
    LINE_DATE,
    PARSED_LINES,
    SPLIT_LINES,
    STARS,
    UPDATED_LAKE,
    parse_integer_sql,
    latest_versions_sql,
)

_BOTH_SIDES = f"""(
    SELECT *, {STARS} AS stars FROM (
        SELECT true AS source, {FIELDS} FROM {ARCHIVED_REVIEWS}
        UNION ALL SELECT false, {FIELDS} FROM reviews WHERE {IN_HISTORY}))"""
_RELOADED = f"SELECT {FIELDS}, TIMESTAMPTZ '2016-04-01 00:00:00+00' AS updated_ts FROM {ARCHIVED_REVIEWS}"

# Expected rows of a load. Excludes updated_ts, which depends on when the load runs.
LOADED_ROWS_SQL = f"SELECT {FIELDS}, int_star_rating FROM {ARCHIVED_REVIEWS}"

BACKFILL_HISTORY_SQL = f"""
SELECT {FIELDS}, int_star_rating, slice_no
FROM {PARSED_LINES} JOIN load_slices ON review_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY slice_no DESC, {TIEBREAK_ORDER}) = 1"""

VALIDATE_LAKE_SQL = f"""
WITH periods(start_date, end_date) AS (VALUES
    (DATE '1998-07-15', DATE '1999-12-31'), (DATE '2000-01-01', DATE '2002-12-31'),
    (DATE '2003-01-01', DATE '2005-12-31'), (DATE '2006-01-01', DATE '2008-12-31'),
    (DATE '2009-01-01', DATE '2011-12-31'), (DATE '1998-07-15', DATE '2015-12-31')),
amounts AS (
    SELECT start_date, end_date, source, unnest(['row_count', 'star_rating', 'helpful_votes', 'total_votes']) AS metric,
        unnest([1, stars, helpful_votes, total_votes]) AS amount
    FROM periods LEFT JOIN {_BOTH_SIDES} ON review_date BETWEEN start_date AND end_date)
SELECT start_date, end_date, metric, coalesce(sum(amount) FILTER (source), 0) AS source_total,
    coalesce(sum(amount) FILTER (NOT source), 0) AS lake_total,
    round(lake_total - source_total, 2) AS difference, difference = 0 AS agrees
FROM amounts GROUP BY start_date, end_date, metric"""

ARCHIVE_TO_EXTRACTS_SQL = f"""
SELECT year(review_date)::INT AS year, product_category, count(*) AS review_count
FROM {ARCHIVED_REVIEWS} WHERE {HAS_REQUIRED_FIELDS} GROUP BY ALL"""

ARCHIVE_REJECTS_SQL = f"""
SELECT file_name, line_no, len(f)::INT AS field_count,
    CASE WHEN line_text = '' THEN 'blank' WHEN len(f) < 15 THEN 'short'
        WHEN f[3] = 'review_id' AND f[15] = 'review_date' THEN 'header'
        WHEN f[3] = '' THEN 'no_key' WHEN f[15] = '' THEN 'no_date'
        WHEN review_date IS NULL THEN 'bad_date' WHEN NOT {IN_HISTORY} THEN 'out_of_range' END AS reason,
    line_text
FROM (SELECT *, {LINE_DATE} AS review_date FROM {SPLIT_LINES}) WHERE line_no <> 1 AND reason IS NOT NULL"""

ARCHIVE_SCHEMA_CHECK_SQL = f"""
WITH pieces AS (
    SELECT file_name, line_no <> 1 AS is_data, {FIELD_NAMES}[position] AS field_name, nullif(f[position], '') AS piece,
        CASE position WHEN 2 THEN {parse_integer_sql(2, "BIGINT")} IS NULL WHEN 5 THEN {parse_integer_sql(5, "BIGINT")} IS NULL
            WHEN 9 THEN {parse_integer_sql(9, "INT")} IS NULL WHEN 10 THEN {parse_integer_sql(10, "INT")} IS NULL
            WHEN 15 THEN {LINE_DATE} IS NULL END AS unreadable
    FROM (SELECT *, unnest(range(1, 16)) AS position FROM {SPLIT_LINES}))
SELECT file_name, field_name, max(piece) FILTER (NOT is_data) AS header_name,
    coalesce(header_name = field_name, false) AS header_ok, count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND piece IS NULL) AS missing_values,
    count(piece) FILTER (is_data AND unreadable) AS bad_values
FROM pieces GROUP BY file_name, field_name"""

SLICE_COVERAGE_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(DATE '1998-07-15', DATE '2015-12-31', INTERVAL 1 DAY))::DATE AS review_date),
planned AS (
    SELECT review_date, count(slice_no)::INT AS slice_count, max(slice_no) AS last_slice_no
    FROM calendar LEFT JOIN load_slices ON review_date BETWEEN start_date AND end_date GROUP BY ALL)
SELECT planned.*, coalesce(n, 0) AS archive_rows, archive_rows * (slice_count - 1) AS surplus_rows
FROM planned LEFT JOIN (SELECT review_date, count(*) AS n FROM {ARCHIVED_REVIEWS} GROUP BY ALL) USING (review_date)"""

SAFE_RATING_SQL = f"""
SELECT star_rating, {INT_RATING} AS int_star_rating, count(*) AS review_count FROM reviews GROUP BY ALL"""

LAKE_SLICE_SQL = f"""
SELECT {FIELDS}, {INT_RATING} AS int_star_rating FROM reviews WHERE year(review_date) BETWEEN 2009 AND 2011"""

LATEST_REVIEWS_SQL = "FROM " + latest_versions_sql(
    "(SELECT *, count(*) OVER (PARTITION BY review_id) AS copies FROM reviews)"
)

DUPLICATE_KEYS_SQL = f"""
SELECT review_id, count(*) AS row_count, count(DISTINCT updated_ts) AS load_count,
    count(DISTINCT row({FIELDS})) AS version_count, count(DISTINCT review_date) AS date_count,
    min(updated_ts) AS first_ts, max(updated_ts) AS last_ts
FROM reviews GROUP BY review_id HAVING count(*) > 1"""

LOAD_AUDIT_SQL = """
SELECT updated_ts, min(review_date) AS first_date, max(review_date) AS last_date, count(*) AS row_count,
    count(DISTINCT review_id) AS key_count, count(DISTINCT review_id) FILTER (first_ts < updated_ts) AS reloaded_keys,
    count(DISTINCT review_id) FILTER (first_ts = updated_ts) AS new_keys
FROM (SELECT *, min(updated_ts) OVER (PARTITION BY review_id) AS first_ts FROM reviews) GROUP BY updated_ts"""

UPSERT_REVIEWS_SQL = f"""
SELECT later.*, CASE WHEN earlier.review_id IS NULL THEN 'inserted'
    WHEN later IS NOT DISTINCT FROM earlier THEN 'kept' ELSE 'updated' END AS outcome
FROM {UPDATED_LAKE} later LEFT JOIN {latest_versions_sql("reviews")} earlier ON earlier.review_id = later.review_id"""

RELOAD_SLICE_SQL = f"""
FROM reviews WHERE year(review_date) <> 2014 UNION ALL {_RELOADED} WHERE year(review_date) = 2014"""

PURGE_WITHDRAWN_REVIEWS_SQL = f"""
FROM reviews WHERE review_id IN (SELECT f[3] FROM {SPLIT_LINES} WHERE line_no <> 1 AND f[3] <> '')"""

COMPACT_LAKE_SQL = f"""
SELECT date_trunc('month', review_date)::DATE AS review_month, count(*) FILTER (NOT kept) AS rows_before,
    count(*) FILTER (kept) AS rows_after, (count(DISTINCT review_date) FILTER (kept))::INT AS days_after,
    coalesce(sum(total_votes) FILTER (kept), 0)::BIGINT AS votes_after
FROM (SELECT *, false AS kept FROM reviews UNION ALL SELECT *, true FROM {latest_versions_sql("reviews")}) GROUP BY ALL"""

RECONCILE_DAYS_SQL = f"""
SELECT review_date, count(*) FILTER (source) AS source_rows, count(*) FILTER (NOT source) AS lake_rows,
    coalesce(sum(stars) FILTER (source), 0) AS source_stars, coalesce(sum(stars) FILTER (NOT source), 0) AS lake_stars,
    coalesce(sum(helpful_votes) FILTER (source), 0)::BIGINT AS source_helpful,
    coalesce(sum(helpful_votes) FILTER (NOT source), 0)::BIGINT AS lake_helpful,
    coalesce(sum(total_votes) FILTER (source), 0)::BIGINT AS source_votes,
    coalesce(sum(total_votes) FILTER (NOT source), 0)::BIGINT AS lake_votes,
    source_rows = lake_rows AND source_helpful = lake_helpful AND source_votes = lake_votes
        AND abs(source_stars - lake_stars) < 0.005 AS agrees
FROM {_BOTH_SIDES} GROUP BY review_date"""

REPAIR_LAKE_SQL = f"""
WITH faulty AS (SELECT review_date FROM ({RECONCILE_DAYS_SQL}) WHERE NOT agrees)
FROM reviews WHERE review_date NOT IN (FROM faulty) UNION ALL {_RELOADED} WHERE review_date IN (FROM faulty)"""

RECONCILE_ROWS_SQL = f"""
WITH sides AS {_BOTH_SIDES},
archived AS (SELECT {FIELDS} FROM sides WHERE source), stored AS (SELECT {FIELDS} FROM sides WHERE NOT source),
changed AS (SELECT review_id FROM ((FROM archived EXCEPT FROM stored) UNION (FROM stored EXCEPT FROM archived))),
counts AS (
    SELECT review_id, count(*) FILTER (source) AS source_rows, count(*) FILTER (NOT source) AS lake_rows
    FROM sides GROUP BY ALL)
SELECT review_id, CASE WHEN lake_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
    WHEN review_id IN (FROM changed) THEN 'changed' WHEN source_rows <> lake_rows THEN 'repeated' END AS status,
    source_rows, lake_rows
FROM counts WHERE lake_rows <> source_rows OR review_id IN (FROM changed)"""

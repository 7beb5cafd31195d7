"""DuckDB reference SQL for the queries in :mod:`reviewlake.queries.metrics`."""

from reviewlake.queries.inputs_sql import (
    CLEAN_REVIEWS,
    HAS_REQUIRED_FIELDS,
    FIELDS,
    IN_HISTORY,
    INT_RATING,
    STARS,
    UPDATED_LAKE,
    latest_versions_sql,
)


def _confidence_interval_sql(column: str) -> str:
    margin = f"1.96 * stddev_samp({column}) / sqrt(count({column}))"
    return f"avg({column}) - {margin} AS ci_low, avg({column}) + {margin} AS ci_high"


NULL_PROFILE_SQL = f"""
SELECT count(*) - count(COLUMNS(*))
FROM (SELECT {FIELDS}, {INT_RATING} AS int_star_rating FROM reviews WHERE {IN_HISTORY})"""

CLEAN_REVIEWS_SQL = f"SELECT * EXCLUDE (stars) FROM {CLEAN_REVIEWS}"

CLEANING_DROPOFF_SQL = f"""
SELECT year(review_date)::INT AS year,
    CASE WHEN customer_id IS NULL THEN 'customer_id' WHEN product_id IS NULL THEN 'product_id'
        WHEN product_parent IS NULL THEN 'product_parent' WHEN product_title IS NULL THEN 'product_title'
        WHEN product_category IS NULL THEN 'product_category' WHEN star_rating IS NULL THEN 'star_rating'
        WHEN review_body IS NULL THEN 'review_body' ELSE 'kept' END AS outcome,
    count(*) AS review_count, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM reviews WHERE {IN_HISTORY} GROUP BY year, outcome"""

RATING_ROWS_SQL = f"SELECT product_id, star_rating, review_date FROM {CLEAN_REVIEWS}"

AVG_PRODUCT_RATING_SQL = f"""
SELECT product_category, product_id, avg(stars) AS avg_stars FROM {CLEAN_REVIEWS}
GROUP BY ALL ORDER BY avg_stars DESC NULLS LAST"""

DESCRIBE_MEASURES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS summary, {name}(stars)::DOUBLE AS star_rating,
        {name}(helpful_votes)::DOUBLE AS helpful_votes, {name}(total_votes)::DOUBLE AS total_votes FROM {CLEAN_REVIEWS}"""
    for name in ("count", "mean", "stddev", "min", "max")
)

WORD_COUNT_HISTOGRAM_SQL = (
    f"SELECT word_count, count(*) AS review_count FROM {CLEAN_REVIEWS} GROUP BY ALL"
)

PRODUCT_DRAWS_SQL = f"""
SELECT draw::INT AS draw_no, product_no, product_id, product_count
FROM (
    SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS product_no, count(*) OVER () AS product_count
    FROM (SELECT DISTINCT product_id FROM {CLEAN_REVIEWS}))
JOIN range(30) draws(draw) ON product_no = ('0x' || md5('42' || draw)[:8])::BIGINT % product_count"""

PRODUCT_PERFORMANCE_SQL = f"{RATING_ROWS_SQL} WHERE product_id IN (SELECT product_id FROM ({PRODUCT_DRAWS_SQL}))"

PRODUCT_PERFORMANCE_INTERVAL_SQL = f"""
SELECT product_id, count(*) AS rated_count, avg(stars) AS avg_stars, {_confidence_interval_sql("stars")}
FROM {CLEAN_REVIEWS} SEMI JOIN ({PRODUCT_DRAWS_SQL}) USING (product_id) WHERE stars IS NOT NULL GROUP BY product_id"""

REVIEW_EVOLUTION_SQL = f"SELECT year, product_category, count(*) AS review_count FROM {CLEAN_REVIEWS} GROUP BY ALL"

VERIFIED_BIAS_SQL = f"SELECT verified_purchase, product_category, avg(stars) AS avg_rating FROM {CLEAN_REVIEWS} GROUP BY ALL"

VERIFIED_GAP_SQL = f"""
SELECT product_category, count(yes) AS verified_count, count(no) AS unverified_count, avg(yes) AS verified_avg,
    avg(no) AS unverified_avg, avg(yes) - avg(no) AS gap,
    sqrt(var_samp(yes) / count(yes) + var_samp(no) / count(no)) AS std_error
FROM (
    SELECT product_category, if(verified_purchase = 'Y', stars, NULL) AS yes,
        if(verified_purchase = 'N', stars, NULL) AS no
    FROM {CLEAN_REVIEWS})
GROUP BY product_category HAVING count(yes) + count(no) > 0"""

RATING_FREQUENCY_SQL = f"""
SELECT product_category, {INT_RATING} AS int_star_rating, count(*) AS review_count,
    count(*) / sum(count(*)) OVER (PARTITION BY product_category) AS share
FROM {CLEAN_REVIEWS} GROUP BY product_category, int_star_rating"""

CATEGORY_RATING_INTERVAL_SQL = f"""
SELECT product_category, count(*) AS product_count, avg(avg_stars) AS mean_stars, {_confidence_interval_sql("avg_stars")}
FROM ({AVG_PRODUCT_RATING_SQL}) WHERE avg_stars IS NOT NULL GROUP BY product_category"""

PRODUCT_KEEP_OR_DROP_SQL = f"""
SELECT product_id, count(*) AS rated_count, avg(stars) AS avg_stars, {_confidence_interval_sql("stars")},
    CASE WHEN ci_high < 3 THEN 'drop' WHEN ci_low > 3 THEN 'keep' ELSE 'unclear' END AS verdict
FROM {CLEAN_REVIEWS} WHERE stars IS NOT NULL GROUP BY product_id"""

PRODUCT_RATING_HISTORY_SQL = f"""
SELECT product_id, date_trunc('month', review_date)::DATE AS review_month, count(*) AS rated_count,
    avg(stars) AS avg_stars, (sum(count(*)) OVER so_far)::BIGINT AS running_count,
    sum(sum(stars)) OVER so_far / sum(count(*)) OVER so_far AS running_avg
FROM {CLEAN_REVIEWS} WHERE stars IS NOT NULL GROUP BY product_id, review_month
WINDOW so_far AS (PARTITION BY product_id ORDER BY review_month)"""

REFRESH_PRODUCT_RATINGS_SQL = f"""
SELECT product_category, product_id, count(*) FILTER (earlier) AS old_count, avg(stars) FILTER (earlier) AS old_avg,
    count(*) FILTER (NOT earlier) AS new_count, avg(stars) FILTER (NOT earlier) AS new_avg
FROM (
    SELECT *, {STARS} AS stars
    FROM (SELECT *, true AS earlier FROM {latest_versions_sql("reviews")} UNION ALL SELECT *, false FROM {UPDATED_LAKE}))
WHERE {HAS_REQUIRED_FIELDS} AND stars IS NOT NULL GROUP BY ALL"""

_EXTRACTS = {
    "null-count": NULL_PROFILE_SQL,
    "star-rating-dist": RATING_ROWS_SQL,
    "avg-product-rating": AVG_PRODUCT_RATING_SQL,
    "describe": DESCRIBE_MEASURES_SQL,
    "word-count": WORD_COUNT_HISTOGRAM_SQL,
    "product-performance": PRODUCT_PERFORMANCE_SQL,
    "review-qty-evolution": REVIEW_EVOLUTION_SQL,
    "verified-bias": VERIFIED_BIAS_SQL,
}
_EXTRACT_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS extract_name, count(*) AS row_count FROM ({query})"
    for name, query in _EXTRACTS.items()
)

METRICS_EXTRACTS_SQL = f"""
SELECT *, initial_rows - clean_rows AS dropped_rows FROM (
    SELECT *, (SELECT count(*) FROM reviews WHERE {IN_HISTORY}) AS initial_rows,
        (SELECT count(*) FROM {CLEAN_REVIEWS}) AS clean_rows
    FROM ({_EXTRACT_SIZES}))"""

CHART_FEEDS_SQL = f"""
SELECT 'star-rating-dist' AS chart, printf('%.0f', stars + 0) AS x, NULL::VARCHAR AS series, count(*)::DOUBLE AS y
FROM {CLEAN_REVIEWS} WHERE stars = floor(stars) GROUP BY stars
UNION ALL SELECT 'null-count', name, NULL, value FROM (UNPIVOT ({NULL_PROFILE_SQL}) ON COLUMNS(*))
UNION ALL SELECT 'avg-product-rating', product_category, NULL, avg(avg_stars)
    FROM ({AVG_PRODUCT_RATING_SQL}) GROUP BY product_category
UNION ALL SELECT 'describe', summary, unnest(['star_rating', 'helpful_votes', 'total_votes']),
    unnest([star_rating, helpful_votes, total_votes]) FROM ({DESCRIBE_MEASURES_SQL})
UNION ALL SELECT 'word-count', word_count::VARCHAR, NULL, review_count FROM ({WORD_COUNT_HISTOGRAM_SQL})
UNION ALL SELECT 'product-performance', product_id, NULL, avg({STARS})
    FROM ({PRODUCT_PERFORMANCE_SQL}) GROUP BY product_id
UNION ALL SELECT 'review-qty-evolution', year::VARCHAR, product_category, review_count FROM ({REVIEW_EVOLUTION_SQL})
UNION ALL SELECT 'verified-bias', product_category, verified_purchase, avg_rating FROM ({VERIFIED_BIAS_SQL})"""

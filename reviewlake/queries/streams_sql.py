"""Equivalent DuckDB SQL for the results of :mod:`reviewlake.queries.streams` once all input has been processed."""

from reviewlake.queries.inputs_sql import (
    HAS_REQUIRED_FIELDS,
    PARSED_LINES,
    STARS,
    UPDATED_LAKE,
    VALID_UPDATES,
    latest_versions_sql,
    scoring_ctes,
)

# Output of the streaming ingest, excluding updated_ts because it is the processing time of each batch.
STREAMED_ROWS_SQL = f"FROM {PARSED_LINES}"

STREAM_UPSERT_SQL = f"FROM {UPDATED_LAKE}"

STREAM_REVIEW_EVOLUTION_SQL = f"""
SELECT year(review_date)::INT AS year, product_category, count(*) AS row_count,
    count(DISTINCT review_id) AS review_count
FROM reviews WHERE {HAS_REQUIRED_FIELDS} GROUP BY ALL"""

STREAM_PRODUCT_RATINGS_SQL = f"""
SELECT product_category, product_id, count({STARS}) AS rated_count, avg({STARS}) AS avg_stars
FROM {latest_versions_sql(VALID_UPDATES)} WHERE product_category IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL HAVING rated_count > 0"""

STREAM_SENTIMENT_SCORE_SQL = f"""
WITH {scoring_ctes("unrated_texts")}
SELECT make_timestamp(epoch_us(written_ts))::DATE AS written_date, prediction, count(*) AS text_count,
    avg(probability) AS avg_probability
FROM scored GROUP BY ALL"""

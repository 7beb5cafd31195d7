"""Equivalent DuckDB SQL for :mod:`reviewlake.queries.sentiment`. Queries that fit a model have no SQL equivalent."""

from reviewlake.queries.inputs_sql import (
    CLEAN_REVIEWS,
    CORPUS,
    IN_TRAINING_YEARS,
    scoring_ctes,
    terms_ctes,
)

SENTIMENT_CORPUS_SQL = (
    f"SELECT review_id, star_rating, review_body, label, word_count FROM {CORPUS}"
)

SENTIMENT_SPLIT_SQL = (
    f"SELECT review_id, updated_ts, star_rating, label, side FROM {CORPUS}"
)

CLASS_BALANCE_SQL = f"""
SELECT side, star_rating, count(*) AS review_count, count(*) / sum(count(*)) OVER (PARTITION BY side) AS share
FROM {CORPUS} GROUP BY side, star_rating"""

SENTIMENT_FUNNEL_SQL = f"""
WITH {terms_ctes(CORPUS)}, dated AS (FROM reviews WHERE {IN_TRAINING_YEARS})
SELECT 'in_range' AS stage, count(*) AS row_count FROM dated
UNION ALL SELECT 'complete', count(review_body) FROM dated WHERE star_rating IS NOT NULL
UNION ALL SELECT 'labelled', count(review_body) FROM dated WHERE star_rating IN ('1', '2', '3', '4', '5')
UNION ALL SELECT 'in_band', count(*) FROM docs
UNION ALL SELECT 'test', count(*) FROM docs WHERE side = 'test'
UNION ALL SELECT 'train', count(*) FROM docs WHERE side = 'train'
UNION ALL SELECT 'test_with_terms', count(*) FROM docs SEMI JOIN terms USING (doc) WHERE side = 'test'
UNION ALL SELECT 'train_with_terms', count(*) FROM docs SEMI JOIN terms USING (doc) WHERE side = 'train'"""

SENTIMENT_SCORE_SQL = f"""
WITH {scoring_ctes("unrated_texts")} SELECT text_id, term_count, prediction, probability FROM scored"""

SENTIMENT_CONFUSION_SQL = f"""
WITH {scoring_ctes(CORPUS)},
cells AS (SELECT label, unnest([0, 1, 2]) AS prediction FROM (SELECT unnest([0, 1, 2]) AS label))
SELECT label, prediction, count(doc) AS review_count,
    count(doc) / nullif(sum(count(doc)) OVER (PARTITION BY label), 0) AS label_share,
    count(doc) / nullif(sum(count(doc)) OVER (PARTITION BY prediction), 0) AS prediction_share
FROM cells LEFT JOIN scored USING (label, prediction) GROUP BY label, prediction"""

SENTIMENT_F1_BY_YEAR_SQL = f"""
WITH {scoring_ctes(CORPUS)}
SELECT year, count(*) AS review_count, avg(hit) AS accuracy, avg(2 * correct / (actual + predicted)) AS f1
FROM (
    SELECT year, hit, sum(hit) OVER labelled AS correct, count(*) OVER labelled AS actual,
        coalesce((histogram(prediction) OVER (PARTITION BY year))[label], 0) AS predicted
    FROM (SELECT *, year(review_date)::INT AS year, (label = prediction)::INT AS hit FROM scored WHERE term_count > 0)
    WINDOW labelled AS (PARTITION BY year, label))
GROUP BY year"""

PRODUCT_SENTIMENT_SQL = f"""
WITH {scoring_ctes(CLEAN_REVIEWS)}
SELECT product_id, count(*) AS review_count, count(*) FILTER (prediction = 0) AS negative_count,
    count(*) FILTER (prediction = 1) AS neutral_count, count(*) FILTER (prediction = 2) AS positive_count,
    count(*) FILTER (term_count = 0) AS unscored_count, avg(stars) AS avg_stars,
    count(*) FILTER (prediction = 0 AND stars >= 4 OR prediction = 2 AND stars <= 2) AS conflict_count
FROM scored GROUP BY product_id"""

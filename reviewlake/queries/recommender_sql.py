"""Equivalent DuckDB SQL for :mod:`reviewlake.queries.recommender`. Queries that fit a model have no SQL equivalent."""

from reviewlake.queries.inputs_sql import IN_HISTORY, INT_RATING, KEY_HASH

_RATINGS = f"""
    ratings AS (
        SELECT *, {INT_RATING} AS int_star_rating, if({KEY_HASH} < 0.7, 'train', 'test') AS side FROM reviews
        WHERE {IN_HISTORY} AND product_category = 'PC' AND customer_id IS NOT NULL AND product_id IS NOT NULL
            AND product_title IS NOT NULL AND int_star_rating BETWEEN 1 AND 5),
    train AS (FROM ratings WHERE side = 'train')"""

_SCORE = (
    "list_sum([pair[1]::DOUBLE * pair[2] FOR pair IN list_zip(c.features, p.features)])"
)


def _brute_force_top_k_sql(predicate: str) -> str:
    return f"""
    SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id))::INT AS place,
        product_id, score
    FROM (SELECT customer_id, product_id, {_SCORE} AS score FROM customer_factors c, product_factors p WHERE {predicate})
    QUALIFY place <= 10"""


RATING_MATRIX_SQL = f"""
WITH {_RATINGS}
SELECT review_id, customer_id, product_id, product_title, int_star_rating,
    (dense_rank() OVER (ORDER BY customer_id))::INT AS int_customer_id,
    (dense_rank() OVER (ORDER BY product_id))::INT AS int_product_id
FROM ratings"""

DENSE_CUSTOMER_IDS_SQL = """
SELECT customer_id, (row_number() OVER (ORDER BY customer_id))::INT AS int_customer_id, count(*) AS review_count
FROM reviews WHERE customer_id IS NOT NULL GROUP BY customer_id"""

PRODUCT_LOOKUP_SQL = """
SELECT product_id, product_title, (dense_rank() OVER (ORDER BY product_id))::INT AS int_product_id,
    count(*) OVER (PARTITION BY product_id) AS title_count
FROM reviews WHERE product_id IS NOT NULL AND product_title IS NOT NULL GROUP BY product_id, product_title"""

RATING_SPLIT_SQL = f"""
WITH {_RATINGS}
SELECT review_id, customer_id, product_id, int_star_rating, side,
    customer_id NOT IN (SELECT customer_id FROM train) AS cold_customer,
    product_id NOT IN (SELECT product_id FROM train) AS cold_product
FROM ratings"""

BASELINE_RMSE_SQL = f"""
WITH {_RATINGS},
test AS (
    SELECT int_star_rating, (SELECT avg(int_star_rating) FROM train) AS global_mean,
        (SELECT avg(int_star_rating) FROM train WHERE product_id = r.product_id) AS product_mean,
        (SELECT avg(int_star_rating) FROM train WHERE customer_id = r.customer_id) AS customer_mean
    FROM ratings r WHERE side = 'test')
SELECT unnest(['global_mean', 'product_mean', 'customer_mean']) AS predictor, count(*) AS scored_rows,
    (SELECT count(*) FROM test) - count(*) AS dropped_rows,
    sqrt(unnest([avg((global_mean - int_star_rating) ** 2), avg((product_mean - int_star_rating) ** 2),
        avg((customer_mean - int_star_rating) ** 2)])) AS rmse
FROM test WHERE product_mean IS NOT NULL AND customer_mean IS NOT NULL"""

TOP_PRODUCTS_SAVED_SQL = _brute_force_top_k_sql("true")

RECOMMEND_UNSEEN_SQL = _brute_force_top_k_sql(
    "NOT EXISTS (FROM reviews r WHERE r.customer_id = c.customer_id AND r.product_id = p.product_id)"
)

RECOMMENDATION_TITLES_SQL = f"""
SELECT customer_id, place, product_id, product_title, score FROM ({TOP_PRODUCTS_SAVED_SQL})
LEFT JOIN (
    SELECT DISTINCT product_id, product_title FROM reviews WHERE product_category = 'PC' AND product_title IS NOT NULL
) USING (product_id)"""

SAVED_MODEL_RMSE_SQL = f"""
WITH {_RATINGS}
SELECT year(review_date)::INT AS year, count(error) AS scored_rows, count(*) - count(error) AS cold_rows,
    sqrt(avg(error ** 2)) AS rmse
FROM (
    SELECT review_date, {_SCORE} - int_star_rating AS error
    FROM ratings LEFT JOIN customer_factors c USING (customer_id) LEFT JOIN product_factors p USING (product_id))
GROUP BY ALL"""

RECOMMENDATION_QUALITY_SQL = f"""
WITH {_RATINGS},
liked AS (
    SELECT customer_id, product_id FROM ratings WHERE side = 'test' AND int_star_rating >= 4
    EXCEPT SELECT customer_id, product_id FROM train),
judged AS (
    FROM customer_factors JOIN (SELECT customer_id, count(*) AS likes FROM liked GROUP BY ALL) USING (customer_id)),
rankers(ranker) AS (VALUES ('saved_model'), ('popularity')),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY ranker, customer_id ORDER BY score DESC, product_id) AS place
    FROM (
        SELECT ranker, customer_id, product_id, likes, (customer_id, product_id) IN (FROM liked) AS hit,
            if(ranker = 'saved_model', {_SCORE}, (SELECT count(*) FROM train WHERE product_id = p.product_id)) AS score
        FROM rankers, judged c, product_factors p
        WHERE NOT EXISTS (FROM train WHERE customer_id = c.customer_id AND product_id = p.product_id))
    QUALIFY place <= 10)
SELECT ranker, (SELECT count(*) FROM judged) AS customer_count, count(DISTINCT product_id) AS product_count,
    count(*) FILTER (hit) / 10 / (SELECT nullif(count(*), 0) FROM judged) AS precision_at_10,
    coalesce(sum(1 / likes) FILTER (hit), 0) / (SELECT nullif(count(*), 0) FROM judged) AS recall_at_10,
    coalesce(sum(1 / log2(place + 1) / list_sum([1 / log2(n + 2) FOR n IN range(least(likes, 10))])) FILTER (hit), 0)
        / (SELECT nullif(count(*), 0) FROM judged) AS ndcg_at_10
FROM rankers LEFT JOIN lists USING (ranker) GROUP BY ranker"""

ALSO_REVIEWED_SQL = """
WITH reviewed AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS reviewers
    FROM reviews WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY customer_id, product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_customers,
        count(*) / (min(a.reviewers + b.reviewers) - count(*)) AS similarity
    FROM reviewed a JOIN reviewed b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2)
SELECT product_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id))::INT AS place,
    other_product_id, shared_customers, similarity
FROM pairs QUALIFY place <= 10"""

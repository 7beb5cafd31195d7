"""DuckDB SQL expressions and subqueries shared by the other ``*_sql`` modules.

The SQL deliberately avoids the library's constants and helpers so that it also verifies them independently.
"""

FIELDS = """marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category,
    star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date"""
FIELD_NAMES = FIELDS.replace(",", " ").split()
TIEBREAK_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name in FIELD_NAMES)

IN_HISTORY = "review_date BETWEEN DATE '1998-07-15' AND DATE '2015-12-31'"
IN_TRAINING_YEARS = "review_date BETWEEN DATE '2010-01-01' AND DATE '2015-12-31'"
HAS_REQUIRED_FIELDS = """customer_id IS NOT NULL AND product_id IS NOT NULL AND product_parent IS NOT NULL
    AND product_title IS NOT NULL AND product_category IS NOT NULL AND star_rating IS NOT NULL
    AND review_body IS NOT NULL"""

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"
WORD_COUNT = f"(1 + len(regexp_extract_all(review_body, '{WHITESPACE_PATTERN}+')))::INT"
STARS = """CASE WHEN regexp_full_match(trim(star_rating, ' '), '-?[0-9]+([.][0-9]+)?')
    THEN trim(star_rating, ' ')::DOUBLE END"""
INT_RATING = """CASE WHEN star_rating IS NULL THEN NULL
    WHEN regexp_full_match(star_rating, '[0-9]+') THEN coalesce(TRY_CAST(star_rating AS INT), -1) ELSE -1 END"""
KEY_HASH = "('0x' || md5('42' || review_id)[:8])::BIGINT / 4294967296"


def parse_integer_sql(position: int, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{position}], '[+-]?[0-9]+') THEN TRY_CAST(f[{position}] AS {data_type}) END"


def latest_versions_sql(relation: str) -> str:
    row_number = f"row_number() OVER (PARTITION BY review_id ORDER BY updated_ts DESC, {TIEBREAK_ORDER})"
    return f"(SELECT * FROM {relation} QUALIFY {row_number} = 1)"


LINE_DATE = """CASE WHEN regexp_full_match(f[15], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[15] >= '0001'
    THEN TRY_CAST(f[15] AS DATE) END"""
SPLIT_LINES = "(SELECT *, string_split(line_text, chr(9)) AS f FROM review_lines)"
PARSED_LINES = f"""(
    SELECT *, {INT_RATING} AS int_star_rating FROM (
        SELECT file_name, line_no, nullif(f[1], '') AS marketplace, {parse_integer_sql(2, "BIGINT")} AS customer_id,
            nullif(f[3], '') AS review_id, nullif(f[4], '') AS product_id, {parse_integer_sql(5, "BIGINT")} AS product_parent,
            nullif(f[6], '') AS product_title, nullif(f[7], '') AS product_category, nullif(f[8], '') AS star_rating,
            {parse_integer_sql(9, "INT")} AS helpful_votes, {parse_integer_sql(10, "INT")} AS total_votes,
            nullif(f[11], '') AS vine, nullif(f[12], '') AS verified_purchase, nullif(f[13], '') AS review_headline,
            nullif(f[14], '') AS review_body, {LINE_DATE} AS review_date
        FROM {SPLIT_LINES} WHERE line_no <> 1)
    WHERE review_id IS NOT NULL AND review_date IS NOT NULL)"""
ARCHIVED_REVIEWS = f"(SELECT * FROM {PARSED_LINES} WHERE {IN_HISTORY})"

VALID_UPDATES = """(
    SELECT * EXCLUDE (batch_no) FROM review_updates WHERE review_id IS NOT NULL AND review_date IS NOT NULL)"""
UPDATED_LAKE = latest_versions_sql(f"(FROM reviews UNION ALL FROM {VALID_UPDATES})")

CLEAN_REVIEWS = f"""(
    SELECT {FIELDS}, {WORD_COUNT} AS word_count, year(review_date)::INT AS year, {STARS} AS stars
    FROM reviews WHERE {IN_HISTORY} AND {HAS_REQUIRED_FIELDS})"""

CORPUS = f"""(
    SELECT *, {WORD_COUNT} AS word_count,
        CASE WHEN star_rating < '3' THEN 0 WHEN star_rating = '3' THEN 1 ELSE 2 END AS label,
        CASE WHEN {KEY_HASH} < 0.2 THEN 'test' ELSE 'train' END AS side
    FROM reviews
    WHERE {IN_TRAINING_YEARS} AND star_rating IN ('1', '2', '3', '4', '5') AND {WORD_COUNT} BETWEEN 3 AND 2000)"""


def terms_ctes(relation: str) -> str:
    """Build the CTEs ``docs`` (``relation`` with a ``doc`` row number) and ``terms`` (one row per term occurrence)."""
    return f"""
    docs AS MATERIALIZED (SELECT *, row_number() OVER () AS doc FROM {relation}),
    pieces AS (
        SELECT doc, trim(unnest(list), '.,;:!?*-()"''') AS piece, generate_subscripts(list, 1) AS position
        FROM (SELECT doc, regexp_split_to_array(review_body, '{WHITESPACE_PATTERN}+') AS list FROM docs)),
    terms AS MATERIALIZED (
        SELECT doc, position, lower(regexp_replace(regexp_replace(coalesce(lemma, piece), '[^a-zA-Z.-]', '', 'g'),
            '^[^a-zA-Z]+|[^a-zA-Z]+$', '', 'g')) AS term
        FROM pieces LEFT JOIN lemma_forms ON form = piece WHERE term <> '')"""


def scoring_ctes(relation: str) -> str:
    """Build CTEs ending in ``scored``, which adds the saved sentiment model's prediction to ``relation``."""
    return f"""{terms_ctes(relation)},
    pulls AS (
        SELECT token, class_label, list_dot_product(vector::DOUBLE[], weights) AS pull
        FROM word_vectors, sentiment_weights),
    class_scores AS (
        SELECT doc, w.class_label, count(*) AS terms, intercept + sum(coalesce(pull, 0)) / count(*) AS score
        FROM terms JOIN sentiment_weights w ON true LEFT JOIN pulls p ON token = term AND p.class_label = w.class_label
        GROUP BY doc, w.class_label, intercept),
    verdicts AS (
        SELECT doc, max(terms) AS terms, first(class_label ORDER BY score DESC, class_label) AS prediction,
            exp(max(score)) / sum(exp(score)) AS probability
        FROM class_scores GROUP BY doc),
    scored AS (SELECT *, coalesce(terms, 0)::INT AS term_count FROM docs LEFT JOIN verdicts USING (doc))"""

"""Equivalent DuckDB SQL for :mod:`reviewlake.queries.text`."""

from reviewlake.queries.inputs_sql import CORPUS, WHITESPACE_PATTERN, terms_ctes

_MARKS = """'.,;:!?*-()"'''"""

# One row per whitespace-delimited token of a review body, with its trailing whitespace and sentence number.
_PIECES = f"""
    spaced AS (
        SELECT doc, review_id, unnest(list) AS spaced, generate_subscripts(list, 1) AS position
        FROM (
            SELECT row_number() OVER () AS doc, review_id,
                regexp_extract_all(review_body, '[^{WHITESPACE_PATTERN[1:]}+{WHITESPACE_PATTERN}*') AS list
            FROM reviews)),
    pieces AS (
        SELECT *, (1 + count(*) FILTER (right(piece, 1) IN ('.', '!', '?')) OVER earlier)::INT AS sentence_no
        FROM (SELECT *, regexp_replace(spaced, '{WHITESPACE_PATTERN}+', '') AS piece FROM spaced)
        WINDOW earlier AS (PARTITION BY doc ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

_VOCABULARY = f"""{terms_ctes(CORPUS)},
    train AS (SELECT doc, term FROM terms JOIN docs USING (doc) WHERE side = 'train'),
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
            count(*) AS total_count, count(DISTINCT doc) AS doc_count,
            ln(((SELECT count(DISTINCT doc) FROM train) + 1) / (doc_count + 1)) AS idf
        FROM train GROUP BY term QUALIFY term_index < 262144)"""

REVIEW_SENTENCES_SQL = f"""
WITH {_PIECES}
SELECT review_id, sentence_no,
    regexp_replace(string_agg(spaced, '' ORDER BY position), '{WHITESPACE_PATTERN}+$', '') AS sentence
FROM pieces GROUP BY doc, review_id, sentence_no"""

REVIEW_TOKENS_SQL = f"""
WITH {_PIECES},
parts AS (
    SELECT *, unnest([1, 2, 3]) AS part,
        unnest([piece[:length(piece) - length(rest)], middle, rest[length(middle) + 1:]]) AS token
    FROM (SELECT *, ltrim(piece, {_MARKS}) AS rest, trim(piece, {_MARKS}) AS middle FROM pieces))
SELECT review_id, sentence_no,
    (row_number() OVER (PARTITION BY doc, sentence_no ORDER BY position, part))::INT AS token_no,
    token, coalesce(lemma, token) AS lemma
FROM parts LEFT JOIN lemma_forms ON form = token WHERE token <> ''"""

REVIEW_TERMS_SQL = f"""
WITH {terms_ctes("reviews")}
SELECT review_id, coalesce(list(term ORDER BY position) FILTER (term IS NOT NULL), []) AS terms,
    count(term)::INT AS term_count
FROM docs LEFT JOIN terms USING (doc) GROUP BY doc, review_id"""

REVIEW_VECTORS_SQL = f"""
WITH {terms_ctes("reviews")}
SELECT review_id, updated_ts, count(*)::INT AS term_count, count(token)::INT AS known_count,
    [{", ".join(f"avg(coalesce(vector[{position}]::DOUBLE, 0))" for position in range(1, 101))}] AS avg_wordvec
FROM docs JOIN terms USING (doc) LEFT JOIN word_vectors ON token = term GROUP BY doc, review_id, updated_ts"""

TERM_VOCABULARY_SQL = f"WITH {_VOCABULARY} FROM vocabulary"

REVIEW_TFIDF_SQL = f"""
WITH {_VOCABULARY}
SELECT review_id, updated_ts, side, term, term_index, count(*)::INT AS tf, count(*) * idf AS tfidf
FROM docs JOIN terms USING (doc) JOIN vocabulary USING (term)
GROUP BY doc, review_id, updated_ts, side, term, term_index, idf"""

UNKNOWN_TERMS_SQL = f"""
WITH {terms_ctes("reviews")}
SELECT term, count(*) AS total_count, count(DISTINCT review_id) AS review_count,
    count(*) / (SELECT count(*) FROM terms) AS share
FROM docs JOIN terms USING (doc) WHERE term NOT IN (SELECT token FROM word_vectors) GROUP BY term"""

APPROX_FREQUENT_TERMS_SQL = f"""
WITH {terms_ctes(CORPUS)}
SELECT label, term, count(*) AS estimated_count, (sum(count(*)) OVER (PARTITION BY label))::BIGINT AS total_terms
FROM docs JOIN terms USING (doc) GROUP BY label, term QUALIFY 1000 * estimated_count >= total_terms"""

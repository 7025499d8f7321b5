"""DuckDB SQL reference implementations of the search and spelling jobs."""

import string

from quadrille.llm.search import TERM_PATTERN

LOWERED_TEXT = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

_TERMS_SQL = f"unnest(regexp_extract_all({LOWERED_TEXT}, '{TERM_PATTERN}')) AS term"

BEST_DOCUMENTS_PER_ITEM_SQL = f"""
    WITH postings AS (
        SELECT doc_id, term, count(*) AS tf
        FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY ALL
    ), lengths AS (
        SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL
    ), norms AS (
        SELECT doc_id, 75 + 25 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths
    ), weights AS (
        SELECT term,
               floor(1000 * ln((SELECT 2 * count(*) + 2 FROM lengths) / (2 * count(*) + 1))) AS w
        FROM postings GROUP BY term
    ), scores AS (
        SELECT item_id, doc_id, sum(w::BIGINT * (1000000000 * tf // (1000 * tf + 12 * m))) AS score
        FROM (SELECT item_id, {_TERMS_SQL} FROM benchmark)
        JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
        GROUP BY ALL
    )
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
           doc_id, score::BIGINT AS score
    FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

WORD_OCCURRENCES_SQL = f"""
    SELECT doc_id, unnest(regexp_extract_all({LOWERED_TEXT}, '[a-zÀ-ÿ]+')) AS word FROM documents
"""

# The placeholder takes a subquery that returns one row per word occurrence.
SPELLING_GROUPS_SQL_TEMPLATE = """
    WITH RECURSIVE words AS (
        SELECT word, count(*) AS n FROM ({}) WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
    ), gaps AS (
        SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
        FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
    ), pairs AS (
        SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest)
        WHERE a.word != b.word
        UNION SELECT word, rest FROM gaps WHERE rest IN (SELECT word FROM words)
        UNION SELECT rest, word FROM gaps WHERE rest IN (SELECT word FROM words)
    ), nearest AS (
        SELECT pairs.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
               max(n) AS best_n
        FROM pairs JOIN words ON words.word = other GROUP BY ALL
    ), forms AS (
        SELECT word, n, coalesce(n_near, 0) AS n_near,
               IF(best_n >= 5 * n, best, NULL) AS form, IF(best_n >= 5 * n, best_n, NULL) AS form_n
        FROM words LEFT JOIN nearest USING (word)
    ), chains AS (
        SELECT word, word AS root, form AS beyond FROM forms
        UNION ALL
        SELECT chains.word, beyond, form FROM chains JOIN forms ON forms.word = beyond
    )
    SELECT word, form, root, n, n_near, form_n
    FROM forms JOIN chains USING (word) WHERE beyond IS NULL
"""
SPELLING_GROUPS_SQL = SPELLING_GROUPS_SQL_TEMPLATE.format(WORD_OCCURRENCES_SQL)

"""Brute-force reference implementations of `queries`, as DuckDB SQL over the corpus tables."""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS nr FROM split
),
windows AS (
    SELECT *,
        CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY nr ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (
    SELECT doc_id, word, nr, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY nr ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY nr) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

# Exact nearest neighbours: what `embedding_neighbours` would return with perfect recall.
EXACT_NEIGHBOURS_SQL = """
SELECT
    q.vec_id AS query_id,
    row_number() OVER (PARTITION BY q.vec_id ORDER BY score, v.vec_id) AS rank,
    v.vec_id,
    score
FROM embeddings q
JOIN embeddings v ON q.vec_id % 100 = 0 AND q.vec_id != v.vec_id,
    LATERAL (SELECT list_distance(q.embedding::DOUBLE[], v.embedding::DOUBLE[]) AS score)
QUALIFY rank <= 10
"""

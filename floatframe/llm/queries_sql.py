"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER same, page_id) END AS refers_to
    FROM payloads
    WINDOW same AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT c.doc_id, c.other_id
    FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = c.other_id
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

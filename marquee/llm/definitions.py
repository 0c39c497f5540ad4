"""Reference DuckDB SQL definitions of the near-duplicate jobs, using all-pairs comparison."""

_CONNECTED_COMPONENTS_SQL = """
reached(node, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON links.one = reached.other
),
roots AS (SELECT node, min(other) AS root FROM reached GROUP BY node)
"""

TEXT_NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
listed AS (
    SELECT doc_id, [array_to_string(words[i : i + 3], ' ')
                    FOR i IN generate_series(1, greatest(len(words) - 3, 1))] AS shingles
    FROM worded WHERE len(words) > 0
),
shingles AS (SELECT DISTINCT doc_id, unnest(shingles) AS shingle FROM listed),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
{_CONNECTED_COMPONENTS_SQL}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(root, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN roots ON node = doc_id
"""

VECTOR_NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),
{_CONNECTED_COMPONENTS_SQL}
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       coalesce(root, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN roots ON node = vec_id
"""

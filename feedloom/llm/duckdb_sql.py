"""DuckDB reference queries that tests compare with the corpus operators' results. They are not designed to scale."""


def _components_sql(table: str, key: str) -> str:
    """Build CTEs for the connected `components` of `table`. Requires a `links` CTE with edges in both directions."""
    return f"""
reached(node, other) AS (
    SELECT {key}, {key} FROM {table} UNION SELECT node, links.other FROM reached JOIN links ON reached.other = one),
components AS (SELECT node AS {key}, min(other) AS component_id FROM reached GROUP BY node)"""


EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(list(word) OVER ahead, ' ') AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 3),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)),
{_components_sql("documents", "doc_id")}
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept FROM sizes JOIN components USING (doc_id)"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE comparable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM comparable a JOIN comparable b USING (label)
    WHERE one <> other AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
{_components_sql("embeddings", "vec_id")}
SELECT vec_id, count(one) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links ON vec_id = one GROUP BY vec_id, component_id"""

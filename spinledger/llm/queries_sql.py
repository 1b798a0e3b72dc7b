"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

# Given `nodes(id)` and symmetric `links(id, other)`, compute each node's degree and component (smallest reachable id).
_COMPONENTS_CTE = """
reached AS (
    SELECT id, id AS origin FROM nodes
    UNION
    SELECT links.other, origin FROM reached JOIN links USING (id) WHERE origin < links.other
),
components AS (
    SELECT id, min(origin) AS component_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id
)
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT id,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
),
nodes AS (SELECT id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (id) GROUP BY id),
common AS (
    SELECT a.id, b.id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id <> b.id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT common.id, other FROM common JOIN nodes a ON a.id = common.id JOIN nodes b ON b.id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id, n_links FROM nodes JOIN components USING (id)
"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b
    ON a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS last_id,
           strlen(payload) >= 1000 AND page_id < last_id AS revisits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, last_id, NULL) AS refers_to,
       NULL::VARCHAR AS error
FROM payloads
"""

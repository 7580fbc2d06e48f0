"""Brute-force DuckDB reference queries for the corpus jobs that have exact expected results."""

# Requires the tables ``items`` (id) and ``links`` (id, other), with each edge listed in both directions.
_CONNECTED_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM items
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
components AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id
)"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT id, array_to_string(words[start : start + 4], ' ') AS shingle
    FROM split, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS starts(start)
    WHERE len(words) > 0
),
items AS (SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT own.id, other.id AS other, count(*) AS common
    FROM shingles own JOIN shingles other ON own.shingle = other.shingle AND own.id != other.id
    GROUP BY ALL
),
links AS (
    SELECT shared.id, other
    FROM shared JOIN items own ON own.id = shared.id JOIN items theirs ON theirs.id = other
    WHERE 100 * common >= 80 * (own.size + theirs.size - common)
),
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links, id = component_id AS kept
FROM items JOIN components USING (id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM items
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        AND len(list_filter(vector, lambda x: x != 0)) > 0
),
links AS (
    SELECT own.id, other.id AS other
    FROM usable own JOIN usable other ON own.label = other.label AND own.id != other.id
    WHERE list_cosine_similarity(own.vector, other.vector) >= 0.98
),
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM pages
),
marked AS (SELECT *, nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(list_transform(
        range(0, 160, 5),
        lambda start: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[start + 1 : start + 5])::INTEGER]
    ), '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to
FROM marked
"""

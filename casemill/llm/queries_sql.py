"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY html) AS last_page
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN payload_bytes >= 1000 AND page_id < last_page THEN 'revisit' ELSE 'response' END AS record_type,
           CASE WHEN record_type = 'revisit' THEN last_page END AS refers_to
    FROM payloads
"""

EXACT_NEIGHBOURS = """
    WITH rounded AS (
        SELECT vec_id, [floor(64 * component::DOUBLE) FOR component IN embedding] AS steps
        FROM embeddings
        WHERE len([component FOR component IN embedding IF isfinite(component)]) = len(embedding)
    ),
    scored AS (
        SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.steps, other.steps)::BIGINT AS score
        FROM rounded AS asking JOIN rounded AS other ON asking.vec_id <> other.vec_id
        WHERE asking.vec_id % 20 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored
    QUALIFY rank <= 20
"""

-- What the archives must hold: of equal payloads of 1000 bytes or more, only that of the largest id is stored.
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN stored_by = page_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(stored_by, page_id) AS refers_to
FROM (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        CASE WHEN strlen(html) >= 1000 THEN max(page_id) OVER (PARTITION BY html) ELSE page_id END AS stored_by
    FROM pages
)

SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(page_id < original AND strlen(payload) >= 1000, 'revisit', 'response') AS record_type,
    CASE WHEN record_type = 'revisit' THEN original END AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS original FROM pages)

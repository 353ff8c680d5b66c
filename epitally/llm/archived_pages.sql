-- Every page as its record. Of equal payloads of 1000 bytes or more, only the last is stored.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           max(page_id) OVER (PARTITION BY payload) AS last_id,
           if(payload_bytes >= 1000, nullif(last_id, page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads

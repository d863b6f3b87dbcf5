-- Of equal payloads, the page with the largest id is the response. Base 32 spells five bits per character.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           row_number() OVER (copies ORDER BY page_id DESC NULLS LAST) > 1 AS revisit,
           max(page_id) OVER copies AS response_id
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, ''))
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda i:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 1 + 5 * i, 5))::INT]), '') AS payload_digest,
       if(revisit, 'revisit', 'response') AS record_type,
       if(revisit, response_id, NULL) AS refers_to
FROM payloads

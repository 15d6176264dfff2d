-- The record that each page gets: of equal payloads, the smallest id is the response.
SELECT page_id, strlen(html) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i:i + 4])::INTEGER]
           FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (SELECT *, min(page_id) OVER (PARTITION BY html) AS original, unhex(sha1(html))::BIT::VARCHAR AS bits
      FROM (SELECT page_id, coalesce(html, '') AS html FROM pages))

-- Peer sightings per business day [d 08:00, d+1 08:00) UTC and title: rows, noticed rows, distinct hashes.
SELECT CAST(seen_at - INTERVAL 8 HOUR AS DATE) AS day, title_id, count(*) AS sightings,
       count(first_notice_at) AS noticed, count(DISTINCT content_key) AS hashes
FROM peer_sightings GROUP BY 1, 2

-- One row per distinct sighting (ip, hash, sighting time): the one with the least sighting_id.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ip, content_key, seen_at ORDER BY sighting_id) AS rn FROM peer_sightings
) WHERE rn = 1

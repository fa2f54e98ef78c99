-- Each link's sightings, split at absences of more than ten days.
WITH sightings AS (
    SELECT link, seen_at, seen_at > lag(seen_at) OVER (PARTITION BY link ORDER BY seen_at) + INTERVAL 240 HOURS
               AS is_back
    FROM (SELECT DISTINCT * FROM scanned_ads WHERE link IS NOT NULL))
SELECT link, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (is_back) OVER (PARTITION BY link ORDER BY seen_at) AS spell FROM sightings)
GROUP BY link, spell

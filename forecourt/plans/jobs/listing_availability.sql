-- Each stored link against its sightings.
SELECT link,
       CASE WHEN max(seen_at) IS NULL THEN 'never_seen'
            WHEN max(seen_at) >= (SELECT max(seen_at) FROM scanned_ads) - INTERVAL 336 HOURS THEN 'active'
            ELSE 'gone' END AS availability,
       max(seen_at) AS last_seen_at, count(DISTINCT scan_id) AS scans
FROM silver_cars LEFT JOIN scanned_ads USING (link)
GROUP BY link

-- Each distinct ad counted in its two windows.
-- uses: scan_changes
SELECT time_bucket(INTERVAL 5 MINUTES, seen_at) - to_minutes(shift) AS window_start,
       count(*) FILTER (change_type = 'NEW') AS new_ads,
       count(*) FILTER (change_type = 'UPDATE') AS updated_ads,
       count(*) FILTER (change_type = 'UNCHANGED') AS unchanged_ads,
       count(*) FILTER (change_type IS NULL) AS linkless_ads
FROM (SELECT DISTINCT scan_id, pos, seen_at, unnest([0, 5]) AS shift FROM scanned_ads)
LEFT JOIN scan_changes USING (scan_id, pos)
GROUP BY window_start

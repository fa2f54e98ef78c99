-- The early stop applied once for each streak limit.
-- uses: ad_streaks
WITH limits AS (SELECT unnest([10, 20, 40, 80, 160]) AS streak_limit),
judged AS (
    SELECT *, change_type <> 'UNCHANGED' AS changed,
           coalesce(pos <= min(pos) FILTER (streak = streak_limit) OVER (PARTITION BY streak_limit, scan_id), true)
               AS is_read
    FROM (SELECT *, unnest((SELECT list(streak_limit) FROM limits)) AS streak_limit FROM ad_streaks))
SELECT streak_limit,
       count(DISTINCT scan_id) FILTER (streak = streak_limit) AS scans_stopped,
       count(*) FILTER (is_read) AS ads_read,
       count(*) FILTER (NOT is_read) AS ads_skipped,
       count(DISTINCT (scan_id, link)) FILTER (changed AND is_read) AS changes_found,
       count(DISTINCT (scan_id, link)) FILTER (changed) - changes_found AS changes_missed
FROM limits LEFT JOIN judged USING (streak_limit)
GROUP BY streak_limit

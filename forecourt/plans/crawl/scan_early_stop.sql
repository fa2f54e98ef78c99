-- The first streak of 40 in each scan, and the ads on either side of it.
-- uses: ad_streaks
SELECT scan_id, stop_pos,
       count(pos) FILTER (stop_pos IS NULL OR pos <= stop_pos) AS ads_read,
       count(pos) FILTER (pos > stop_pos) AS ads_skipped
FROM (SELECT DISTINCT scan_id FROM scanned_ads)
LEFT JOIN (SELECT scan_id, min(pos) AS stop_pos FROM ad_streaks WHERE streak = 40 GROUP BY ALL) USING (scan_id)
LEFT JOIN ad_streaks USING (scan_id)
GROUP BY scan_id, stop_pos

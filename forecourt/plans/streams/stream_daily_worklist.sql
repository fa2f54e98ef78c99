-- The changed links of each day.
-- uses: scan_changes
SELECT DISTINCT seen_at::DATE AS seen_date, link, change_type
FROM scan_changes JOIN scanned_ads USING (scan_id, pos, link)
WHERE change_type <> 'UNCHANGED'

-- Updates whose two price texts have the same digits.
-- uses: scan_changes
SELECT link, old_price_raw AS saved_price_raw,
       count(*) FILTER (is_false) AS false_updates,
       count(*) FILTER (is_false IS NOT TRUE) AS other_updates,
       count(DISTINCT scan_id) FILTER (is_false) AS scans
FROM (SELECT *, nullif(regexp_replace(price_raw, '[^0-9]', '', 'g'), '')
                    = regexp_replace(old_price_raw, '[^0-9]', '', 'g') AS is_false
      FROM scan_changes WHERE change_type = 'UPDATE')
GROUP BY link, old_price_raw
HAVING false_updates > 0

-- The first changed ad of each link that a scan reaches.
-- uses: scan_changes, scan_early_stop
SELECT scan_id, link, row_number() OVER (PARTITION BY scan_id ORDER BY pos)::INTEGER AS work_order,
       pos AS first_pos, change_type, price_raw
FROM (SELECT * FROM scan_changes JOIN scan_early_stop USING (scan_id)
      WHERE change_type <> 'UNCHANGED' AND (stop_pos IS NULL OR pos <= stop_pos)
      QUALIFY row_number() OVER (PARTITION BY scan_id, link ORDER BY pos) = 1)

-- The last saved line of each link.
SELECT link, price_raw, count(*) OVER (PARTITION BY link) AS saved_lines
FROM listing_state
QUALIFY row_number() OVER (PARTITION BY link ORDER BY line_no DESC) = 1

-- The last valid row of each link in each batch.
-- uses: valid_rows
SELECT * EXCLUDE (row_id, crawled_at) FROM valid_rows
QUALIFY row_number() OVER (PARTITION BY batch_date, link ORDER BY row_id DESC) = 1

-- The raw rows, with empty text as null.
SELECT batch_date, nullif(COLUMNS(* EXCLUDE (row_id, batch_date, crawled_at)), '')
FROM (SELECT DISTINCT * FROM bronze_listings)

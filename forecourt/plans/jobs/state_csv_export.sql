-- The updated crawl state as CSV gives it back: empty text is null.
-- uses: state_upsert
SELECT nullif(link, '') AS link, nullif(price_raw, '') AS price_raw FROM state_upsert

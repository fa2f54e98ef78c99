-- The last crawled price text of each link, else the saved one.
-- uses: state_load
WITH crawled AS (
    SELECT link, price_raw FROM bronze_listings WHERE link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY batch_date DESC, row_id DESC) = 1)
SELECT link, price_raw, if(link IN (SELECT link FROM state_load), 'replaced', 'added') AS outcome FROM crawled
UNION ALL
SELECT link, price_raw, 'kept' FROM state_load ANTI JOIN crawled USING (link)

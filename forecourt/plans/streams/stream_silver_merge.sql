-- The stored rows and each new link's first crawl, with the price of the last crawl.
-- uses: valid_rows
WITH crawled AS (
    SELECT * EXCLUDE (row_id, batch_date, crawled_at)
             REPLACE (first_value(price) OVER (PARTITION BY link ORDER BY crawled_at DESC, row_id DESC) AS price)
    FROM valid_rows
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY crawled_at, row_id) = 1)
SELECT car.* REPLACE (coalesce(crawled.price, car.price) AS price)
FROM silver_cars AS car LEFT JOIN crawled USING (link)
UNION ALL
SELECT * FROM crawled ANTI JOIN silver_cars USING (link)

-- The stored rows with their latest prices, and the new links whole.
-- uses: silver_first_load
SELECT car.* REPLACE (coalesce(crawled.price, car.price) AS price)
FROM silver_cars AS car LEFT JOIN silver_first_load AS crawled USING (link)
UNION ALL
SELECT * FROM silver_first_load ANTI JOIN silver_cars USING (link)

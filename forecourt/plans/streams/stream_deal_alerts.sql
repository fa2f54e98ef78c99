-- The earliest crawl of each link and price that is 15% or more below its market.
-- uses: valid_rows, market_baseline
SELECT link, price, crawled_at, location, median_price
FROM valid_rows JOIN market_baseline USING (brand, model, year, transmission, fuel_type)
WHERE price <= 0.85 * median_price
QUALIFY row_number() OVER (PARTITION BY link, price ORDER BY crawled_at, row_id) = 1

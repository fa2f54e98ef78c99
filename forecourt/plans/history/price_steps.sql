-- Each valid row with the price of the link's crawl before it, and the link's first brand and model.
-- uses: valid_rows
SELECT link, crawled_at, row_id, price, lag(price) OVER crawls AS old_price,
       first_value(brand) OVER crawls AS brand, first_value(model) OVER crawls AS model
FROM valid_rows
WINDOW crawls AS (PARTITION BY link ORDER BY crawled_at, row_id)

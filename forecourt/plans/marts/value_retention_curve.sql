-- Each model year against the newest one with at least three listings.
-- uses: market_prices
SELECT brand, model, transmission, fuel_type, year, total_cars_in_market AS total_cars, median_price,
       first_value(year) OVER series - year AS years_older,
       median_price / first_value(median_price) OVER series AS retention
FROM market_prices
WHERE total_cars_in_market >= 3
WINDOW series AS (PARTITION BY brand, model, transmission, fuel_type ORDER BY year DESC)

-- Each model year against the next older one with at least three listings.
-- uses: market_prices
SELECT brand, model, transmission, fuel_type, year, median_price, older_year, older_price,
       year - older_year AS year_gap,
       round(((median_price - older_price) / median_price / year_gap * 100)::VARCHAR::DECIMAL(38, 25), 2)::DOUBLE
           AS "depreciation_per_year_%"
FROM (SELECT *, lag(year) OVER series AS older_year, lag(median_price) OVER series AS older_price
      FROM market_prices
      WHERE total_cars_in_market >= 3
      WINDOW series AS (PARTITION BY brand, model, transmission, fuel_type ORDER BY year))
WHERE older_year IS NOT NULL

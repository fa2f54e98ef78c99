-- The markets that are large enough to judge prices by.
-- uses: market_prices
SELECT * FROM market_prices WHERE total_cars_in_market >= 5

-- The lower median and the size of every market.
SELECT brand, model, year, transmission, fuel_type,
       quantile_disc(price, 0.5) AS median_price, count(*) AS total_cars_in_market
FROM silver_cars
GROUP BY ALL

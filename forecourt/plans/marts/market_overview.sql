-- Totals over the cube of province, brand and fuel.
SELECT location, brand, fuel_type, count(*) AS listings, count(DISTINCT named_model) AS models,
       min(price) AS min_price, quantile_disc(price, 0.5) AS median_price, max(price) AS max_price,
       avg(km_driven) AS mean_km
FROM (SELECT *, [brand, model] AS named_model FROM silver_cars)
GROUP BY CUBE (location, brand, fuel_type)
HAVING count(*) > 0

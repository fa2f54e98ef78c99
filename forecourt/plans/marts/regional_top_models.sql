-- The three largest groups of each province, with ties.
SELECT location, rank() OVER (PARTITION BY location ORDER BY count(*) DESC)::INTEGER AS rank_in_region,
       brand, model, count(*) AS total_listings, quantile_disc(price, 0.5) AS regional_median_price
FROM silver_cars
GROUP BY location, brand, model
HAVING count(*) >= 5
QUALIFY rank_in_region <= 3

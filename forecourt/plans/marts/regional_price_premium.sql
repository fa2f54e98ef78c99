-- Each model in a province against the same model in the country.
SELECT DISTINCT location, brand, model, count(*) OVER regional AS total_listings,
       quantile_disc(price, 0.5) OVER regional AS regional_median_price,
       quantile_disc(price, 0.5) OVER countrywide AS national_median_price,
       regional_median_price / national_median_price AS price_ratio,
       total_listings / count(*) OVER (PARTITION BY location) AS regional_share,
       count(*) OVER countrywide / count(*) OVER () AS national_share
FROM silver_cars
WINDOW regional AS (PARTITION BY location, brand, model), countrywide AS (PARTITION BY brand, model)
QUALIFY total_listings >= 5

-- The markets of each car's least link, under the commonest spelling of brand and model.
-- uses: repost_clusters, spelling_variants
SELECT coalesce(brands.preferred, car.brand) AS brand, coalesce(models.preferred, car.model) AS model,
       year, transmission, fuel_type, quantile_disc(price, 0.5) AS median_price, count(*) AS total_cars_in_market
FROM silver_cars AS car JOIN repost_clusters USING (link)
LEFT JOIN spelling_variants AS brands ON brands.field = 'brand' AND brands.spelling = car.brand
LEFT JOIN spelling_variants AS models ON models.field = 'model' AND models.spelling = car.model
WHERE link = cluster_link
GROUP BY ALL
HAVING count(*) >= 5

-- The labels of the stored table against those of the merged one.
-- uses: market_deals, silver_merge_backlog
WITH merged AS (
    SELECT link, price, count(*) OVER market AS size, quantile_disc(price, 0.5) OVER market AS median_price
    FROM silver_merge_backlog
    WINDOW market AS (PARTITION BY brand, model, year, transmission, fuel_type))
SELECT CASE WHEN car.price IS NULL THEN 'Absent' ELSE coalesce(deal_label, 'Unrated') END AS label_before,
       CASE WHEN size < 5 THEN 'Unrated'
            WHEN merged.price <= 0.85 * merged.median_price THEN 'Great Deal (>15% cheaper)'
            WHEN merged.price <= 0.95 * merged.median_price THEN 'Good Price (5-15% cheaper)'
            WHEN merged.price >= 1.15 * merged.median_price THEN 'Overpriced (>15% more)'
            ELSE 'Market Price' END AS label_after,
       coalesce(car.price <> merged.price, false) AS repriced,
       count(*) AS listings
FROM merged LEFT JOIN silver_cars AS car USING (link) LEFT JOIN market_deals USING (link)
GROUP BY ALL

-- Each touched market recomputed from the prices in force right after the batch.
-- uses: merge_change_log, silver_merge_backlog
WITH versions AS (
    SELECT link, brand, model, year, transmission, fuel_type, since, new_price,
           lead(since, 1, DATE '9999-12-31') OVER (PARTITION BY link ORDER BY since) AS until
    FROM (SELECT link, DATE '0001-01-01' AS since, price AS new_price FROM silver_cars
          UNION ALL SELECT link, batch_date, new_price FROM merge_change_log)
    JOIN silver_merge_backlog USING (link)),
touched AS (
    SELECT batch_date, brand, model, year, transmission, fuel_type, count(*) AS changed_listings
    FROM merge_change_log JOIN silver_merge_backlog USING (link)
    WHERE merge_action <> 'same'
    GROUP BY ALL)
SELECT batch_date, brand, model, year, transmission, fuel_type, count(*) AS total_cars_in_market,
       quantile_disc(new_price, 0.5) AS median_price, changed_listings
FROM touched JOIN versions USING (brand, model, year, transmission, fuel_type)
WHERE since <= batch_date AND batch_date < until
GROUP BY ALL
HAVING count(*) >= 5

-- The links with several valid rows in a batch.
-- uses: valid_rows
SELECT batch_date, link, count(*) AS valid_rows,
       count(DISTINCT (title, price, km_driven, brand, model, year, location, transmission, fuel_type)) AS variants,
       min(price) AS min_price, max(price) AS max_price
FROM valid_rows
GROUP BY batch_date, link
HAVING count(*) > 1

-- Each distinct raw row in the ten typed columns, with its batch and time of crawling.
SELECT DISTINCT row_id, batch_date, crawled_at, link,
       trim(regexp_replace(regexp_replace(title, '[^\p{L}\p{N}\s\v]', '', 'g'), '[\s\v]+', ' ', 'g'), ' ') AS title,
       try_cast(regexp_extract(replace(replace(price_raw, '.', ''), ' đ', ''), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1)
                AS BIGINT) AS price,
       coalesce(try_cast(regexp_extract(mileage, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS BIGINT), 0) AS km_driven,
       brand, model,
       try_cast(regexp_extract(model_year, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS INTEGER) AS year,
       trim(string_split(address, ',')[-1], ' ') AS location,
       gearbox AS transmission, fuel AS fuel_type
FROM bronze_listings

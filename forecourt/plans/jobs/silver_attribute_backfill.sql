-- Each stored car with the latest non-empty text crawled for four more attributes.
SELECT silver_cars.*, origin, car_condition, body_type,
       try_cast(regexp_extract(seats, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS INTEGER) AS seats
FROM silver_cars LEFT JOIN (
    SELECT link,
           last(origin ORDER BY crawled_at, row_id) FILTER (origin != '') AS origin,
           last(car_condition ORDER BY crawled_at, row_id) FILTER (car_condition != '') AS car_condition,
           last(body_type ORDER BY crawled_at, row_id) FILTER (body_type != '') AS body_type,
           last(seats ORDER BY crawled_at, row_id) FILTER (seats != '') AS seats
    FROM bronze_listings GROUP BY link) USING (link)

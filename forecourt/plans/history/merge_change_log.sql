-- Each batch's row of a link, compared with the price before that batch.
-- uses: clean_listings
SELECT batch_date, link,
       CASE WHEN old_price IS NULL THEN 'insert' WHEN old_price = new_price THEN 'same' ELSE 'update' END
           AS merge_action,
       old_price, new_price
FROM (SELECT batch_date, link, batch.price AS new_price,
             coalesce(lag(batch.price) OVER (PARTITION BY link ORDER BY batch_date), car.price) AS old_price
      FROM clean_listings AS batch LEFT JOIN silver_cars AS car USING (link))

-- The links whose saved and stored prices don't agree.
-- uses: saved_prices
SELECT coalesce(saved.link, car.link) AS link,
       CASE WHEN saved.link IS NULL THEN 'not_in_state'
            WHEN car.link IS NULL THEN 'not_in_silver'
            WHEN amount IS NULL THEN 'unreadable_price'
            ELSE 'price_differs' END AS problem,
       amount AS state_price, price AS silver_price
FROM saved_prices AS saved FULL JOIN silver_cars AS car ON saved.link = car.link
WHERE (amount = price) IS NOT TRUE

-- Each link's attributes from its first batch and its price from its last.
-- uses: clean_listings
SELECT * EXCLUDE (batch_date)
         REPLACE (first_value(price) OVER (PARTITION BY link ORDER BY batch_date DESC) AS price)
FROM clean_listings
QUALIFY row_number() OVER (PARTITION BY link ORDER BY batch_date) = 1

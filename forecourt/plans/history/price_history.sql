-- Each link's runs of equal price.
-- uses: price_steps
SELECT link, version_no::INTEGER AS version_no, price, min(crawled_at) AS valid_from,
       lead(min(crawled_at)) OVER (PARTITION BY link ORDER BY version_no) AS valid_to, count(*) AS crawls
FROM (SELECT *, count_if(old_price IS DISTINCT FROM price) OVER (PARTITION BY link ORDER BY crawled_at, row_id)
                    AS version_no
      FROM price_steps)
GROUP BY link, version_no, price

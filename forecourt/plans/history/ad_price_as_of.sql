-- Each ad with the latest crawl of its link up to its time.
-- uses: ad_prices, valid_rows
SELECT scan_id, pos, ad.link, amount AS ad_price, coalesce(crawl.price, car.price) AS known_price,
       crawled_at AS known_at
FROM ad_prices AS ad
LEFT JOIN valid_rows AS crawl ON crawl.link = ad.link AND crawled_at <= seen_at
LEFT JOIN silver_cars AS car ON car.link = ad.link
QUALIFY row_number() OVER (PARTITION BY scan_id, pos ORDER BY crawled_at DESC, row_id DESC) = 1

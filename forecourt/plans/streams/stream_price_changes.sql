-- The priced ads that differ from the one before, or from the saved price.
-- uses: ad_prices, saved_prices
SELECT scan_id, pos, link, seen_at,
       coalesce(lag(ad.amount) OVER (PARTITION BY link ORDER BY seen_at, scan_id, pos), saved.amount) AS old_price,
       ad.amount AS new_price
FROM ad_prices AS ad LEFT JOIN saved_prices AS saved USING (link)
WHERE ad.amount IS NOT NULL
QUALIFY old_price <> new_price

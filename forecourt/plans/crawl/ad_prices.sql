-- Each distinct linked ad with the amount that it shows.
SELECT DISTINCT scan_id, pos, link, seen_at,
       try_cast(regexp_extract(replace(replace(price_raw, '.', ''), ' đ', ''), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1)
                AS BIGINT) AS amount
FROM scanned_ads
WHERE link IS NOT NULL

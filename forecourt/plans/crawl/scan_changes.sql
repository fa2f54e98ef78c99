-- Each distinct linked ad, compared with the saved price text.
-- uses: state_load
SELECT DISTINCT scan_id, pos, ad.link,
       CASE WHEN saved.link IS NULL THEN 'NEW'
            WHEN saved.price_raw = ad.price_raw THEN 'UNCHANGED'
            ELSE 'UPDATE' END AS change_type,
       saved.price_raw AS old_price_raw, ad.price_raw
FROM scanned_ads AS ad LEFT JOIN state_load AS saved ON ad.link = saved.link
WHERE ad.link IS NOT NULL

-- The spellings that share a folded form.
WITH spellings AS (
    SELECT field, spelling, count(*) AS listings,
           trim(regexp_replace(lower(nfc_normalize(spelling)), '[\s\v\xA0]+', ' ', 'g'), ' ') AS folded
    FROM (SELECT unnest(['brand', 'model', 'location']) AS field, unnest([brand, model, location]) AS spelling
          FROM silver_cars)
    GROUP BY field, spelling)
SELECT field, spelling, listings,
       first_value(spelling) OVER (PARTITION BY field, folded ORDER BY listings DESC, spelling) AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY field, folded) > 1

-- The amount of each link's saved price text.
-- uses: state_load
SELECT link,
       try_cast(regexp_extract(replace(replace(price_raw, '.', ''), ' đ', ''), '^[\s\v]*([+-]?\d+)[\s\v]*$', 1)
                AS BIGINT) AS amount
FROM state_load

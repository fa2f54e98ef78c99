-- The numbers whose tolerant and standard readings differ.
-- uses: typed_rows
WITH texts AS (
    SELECT row_id, 'price_raw' AS field, price_raw AS raw_text, price AS strict_value, 'đ' AS unit
    FROM bronze_listings JOIN typed_rows USING (row_id)
    UNION
    SELECT row_id, 'mileage', mileage, km_driven, 'km' FROM bronze_listings JOIN typed_rows USING (row_id)),
parts AS (
    SELECT *, regexp_extract(
        raw_text, '^[\s\v\xA0]*(\d+|\d{1,3}(?:\.\d{3})+|\d{1,3}(?:,\d{3})+)[\s\v\xA0]*(đ|km|)[\s\v\xA0]*$',
        ['digits', 'unit']) AS part
    FROM texts)
SELECT row_id, field, raw_text, strict_value, try_cast(translate(part.digits, '.,', '') AS BIGINT) AS tolerant_value
FROM parts
WHERE coalesce(part.unit, '') IN ('', unit) AND tolerant_value IS NOT NULL
  AND tolerant_value IS DISTINCT FROM strict_value

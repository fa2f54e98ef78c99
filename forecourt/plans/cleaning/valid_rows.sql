-- The typed rows that may enter the clean table.
-- uses: typed_rows
SELECT * FROM typed_rows
WHERE regexp_matches(link, '^https?://') AND location <> '' AND price BETWEEN 50000000 AND 5000000000
  AND km_driven > 0 AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
  AND transmission IS NOT NULL AND fuel_type IS NOT NULL

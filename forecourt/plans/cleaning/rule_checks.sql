-- Every typed row against every rule.
-- uses: typed_rows
SELECT row_id, batch_date, rule_no, rule_name, coalesce(broken, false) AS broken
FROM typed_rows, LATERAL (VALUES
    (1, 'location_null', location IS NULL),
    (2, 'location_empty', location = ''),
    (3, 'link_scheme', NOT regexp_matches(coalesce(link, ''), '^https?://')),
    (4, 'price_null', price IS NULL),
    (5, 'price_range', price NOT BETWEEN 50000000 AND 5000000000),
    (6, 'brand_null', brand IS NULL),
    (7, 'model_null', model IS NULL),
    (8, 'year_null', year IS NULL),
    (9, 'km_not_positive', km_driven <= 0),
    (10, 'transmission_null', transmission IS NULL),
    (11, 'fuel_type_null', fuel_type IS NULL)) AS rules(rule_no, rule_name, broken)

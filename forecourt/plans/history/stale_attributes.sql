-- The attributes in which a stored row and its latest crawl differ.
-- uses: valid_rows
WITH latest AS (
    SELECT * FROM valid_rows
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY crawled_at DESC, row_id DESC) = 1)
SELECT link, field, stored_value, crawled_value
FROM silver_cars AS car JOIN latest USING (link), LATERAL (VALUES
    ('title', car.title, latest.title),
    ('km_driven', car.km_driven::VARCHAR, latest.km_driven::VARCHAR),
    ('brand', car.brand, latest.brand),
    ('model', car.model, latest.model),
    ('year', car.year::VARCHAR, latest.year::VARCHAR),
    ('location', car.location, latest.location),
    ('transmission', car.transmission, latest.transmission),
    ('fuel_type', car.fuel_type, latest.fuel_type)) AS pairs(field, stored_value, crawled_value)
WHERE stored_value IS DISTINCT FROM crawled_value

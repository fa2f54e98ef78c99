-- The three scores of each car that isn't heavily used.
WITH eligible AS (
    SELECT link, price, 2027 - year AS age, if(age > 0, km_driven / age, 0) AS km_per_year,
           CASE WHEN price <= 300000000 THEN '1. Dưới 300 Tr'
                WHEN price <= 500000000 THEN '2. Từ 300 - 500 Tr'
                WHEN price <= 700000000 THEN '3. Từ 500 - 700 Tr'
                ELSE '4. Trên 700 Tr' END AS budget_segment
    FROM silver_cars
    WHERE km_per_year < 20000),
unrounded AS (
    SELECT *, least(40, 40 - (km_per_year - 5000) / 15000 * 40) AS usage_points,
           if(high = low, 10, 20 - (price - low) / (high - low) * 20) AS value_points
    FROM eligible
    JOIN (SELECT budget_segment, min(price) AS low, max(price) AS high FROM eligible GROUP BY ALL)
    USING (budget_segment))
SELECT link, budget_segment, age, km_per_year, if(age >= 10, 0, 40 - 4 * age) AS score_year,
       round(usage_points::VARCHAR::DECIMAL(38, 25), 1)::DOUBLE AS score_usage,
       round(value_points::VARCHAR::DECIMAL(38, 25), 1)::DOUBLE AS score_value,
       score_year + score_usage + score_value AS total_score
FROM unrounded

-- Weekly medians of each link's latest price in the week.
-- uses: valid_rows
WITH latest AS (
    SELECT *, date_trunc('week', crawled_at)::DATE AS week_start FROM valid_rows
    QUALIFY row_number() OVER (PARTITION BY link, week_start ORDER BY crawled_at DESC, row_id DESC) = 1),
weeks AS (
    SELECT brand, model, year, week_start, count(*) AS listings, quantile_disc(price, 0.5) AS median_price
    FROM latest GROUP BY ALL HAVING count(*) >= 3)
SELECT *, lag(week_start) OVER series AS previous_week, median_price / lag(median_price) OVER series AS price_ratio
FROM weeks
WINDOW series AS (PARTITION BY brand, model, year ORDER BY week_start)

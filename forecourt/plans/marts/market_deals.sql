-- Each listing against its market. Rounding goes through the decimal text of the double, as Spark's does.
-- uses: market_baseline
SELECT link, location, brand, model, year, transmission, price, median_price,
       round(((price - median_price) / median_price * 100)::VARCHAR::DECIMAL(38, 25), 1)::DOUBLE AS diff_percentage,
       CASE WHEN price <= 0.85 * median_price THEN 'Great Deal (>15% cheaper)'
            WHEN price <= 0.95 * median_price THEN 'Good Price (5-15% cheaper)'
            WHEN price >= 1.15 * median_price THEN 'Overpriced (>15% more)'
            ELSE 'Market Price' END AS deal_label
FROM silver_cars JOIN market_baseline USING (brand, model, year, transmission, fuel_type)

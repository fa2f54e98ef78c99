-- The raw rows that break a rule, with the names of all they break.
-- uses: rule_checks
SELECT DISTINCT row_id, batch_date, link, price_raw, mileage, model_year, address, failed_rules
FROM bronze_listings
JOIN (SELECT row_id, string_agg(rule_name, ',' ORDER BY rule_no) AS failed_rules
      FROM rule_checks WHERE broken GROUP BY row_id) USING (row_id)

-- The failures of each rule per batch.
-- uses: rule_checks
SELECT batch_date, rule_name, count(*) FILTER (broken) AS failed,
       count(*) FILTER (rule_no = first_broken) AS first_failed, count(*) AS batch_rows
FROM (SELECT *, min(rule_no) FILTER (broken) OVER (PARTITION BY row_id) AS first_broken FROM rule_checks)
GROUP BY batch_date, rule_name

-- The Kaplan-Meier estimate of time on show, per deal label.
-- uses: market_deals
WITH stays AS (
    SELECT deal_label, (max(seen_at)::DATE - min(seen_at)::DATE)::INTEGER AS days_listed,
           max(seen_at) < (SELECT max(seen_at) FROM scanned_ads) - INTERVAL 336 HOURS AS has_ended
    FROM market_deals JOIN scanned_ads USING (link)
    GROUP BY deal_label, link),
durations AS (
    SELECT deal_label, days_listed,
           sum(count(*)) OVER (PARTITION BY deal_label ORDER BY days_listed DESC)::BIGINT AS at_risk,
           count(*) FILTER (has_ended) AS ended
    FROM stays GROUP BY deal_label, days_listed)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY deal_label ORDER BY days_listed) AS survival
FROM durations

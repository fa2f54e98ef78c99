-- The links with at least 1% of a day's distinct sightings.
SELECT seen_at::DATE AS seen_date, link, count(*) AS sightings
FROM (SELECT DISTINCT * FROM scanned_ads WHERE link IS NOT NULL)
GROUP BY seen_date, link
QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY seen_date)

-- All listings that chains of matches reach from each listing.
WITH RECURSIVE matches AS (
    SELECT a.link, b.link AS other
    FROM silver_cars AS a JOIN silver_cars AS b USING (brand, model, year, transmission, fuel_type, location)
    WHERE coalesce(a.title = b.title AND a.title <> '', false)::INTEGER
          + (a.km_driven = b.km_driven)::INTEGER + (a.price = b.price)::INTEGER >= 2),
reached AS (
    SELECT link, other FROM matches
    UNION
    SELECT reached.link, matches.other FROM reached JOIN matches ON reached.other = matches.link)
SELECT link, min(other) AS cluster_link, count(*) AS cluster_size FROM reached GROUP BY link

-- Cuts and raises between successive crawls, per model.
-- uses: price_steps
SELECT brand, model, count(DISTINCT link) AS listings,
       count(DISTINCT link) FILTER (price < old_price) AS listings_cut,
       count(*) FILTER (price < old_price) AS cuts, count(*) FILTER (price > old_price) AS raises,
       avg((old_price - price) / old_price) FILTER (price < old_price) AS mean_cut_share
FROM price_steps
GROUP BY brand, model

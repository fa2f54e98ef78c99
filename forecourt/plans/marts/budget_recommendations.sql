-- The five best totals of each band; the link settles ties.
-- uses: budget_scores
SELECT budget_segment,
       row_number() OVER (PARTITION BY budget_segment ORDER BY round(total_score, 1) DESC, link)::INTEGER
           AS recommendation_rank,
       link, location, brand, model, year, price, total_score, score_year, score_usage, score_value
FROM budget_scores JOIN silver_cars USING (link)
QUALIFY recommendation_rank <= 5

-- The best totals per province and band among the cars priced 5% or more below their market.
-- uses: budget_scores, market_deals
SELECT link, location, budget_segment,
       rank() OVER (PARTITION BY location, budget_segment ORDER BY round(total_score, 1) DESC)::INTEGER AS deal_rank,
       round(total_score, 1) AS total_score, price, median_price
FROM budget_scores JOIN market_deals USING (link)
WHERE price <= 0.95 * median_price
QUALIFY deal_rank <= 5

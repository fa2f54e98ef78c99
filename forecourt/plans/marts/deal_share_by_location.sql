-- Each province against all four labels.
-- uses: market_deals
SELECT location, label AS deal_label, count(*) FILTER (given = label) AS listings,
       listings / count(*) AS share, sum(if(given = label, median_price - price, 0))::BIGINT AS total_saving
FROM (SELECT location, price, median_price, deal_label AS given,
             unnest(['Great Deal (>15% cheaper)', 'Good Price (5-15% cheaper)',
                     'Market Price', 'Overpriced (>15% more)']) AS label
      FROM market_deals)
GROUP BY location, label

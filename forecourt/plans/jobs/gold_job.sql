-- The outcome of exporting the three marts to a working database.
-- uses: market_deals, regional_top_models, depreciation_by_year
SELECT table_name, 'ok' AS status, row_count, NULL::VARCHAR AS error
FROM (SELECT 'gold_deals' AS table_name, count(*) AS row_count FROM market_deals
      UNION ALL SELECT 'gold_regional', count(*) FROM regional_top_models
      UNION ALL SELECT 'gold_depreciation', count(*) FROM depreciation_by_year)

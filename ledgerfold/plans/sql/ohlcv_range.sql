-- The current bars of held tickers in the report range.
SELECT * EXCLUDE (fetched_at)
FROM load_price_bars
WHERE quote_date >= DATE '2025-01-01' AND quote_date < DATE '2025-12-31'
  AND ticker IN (SELECT ticker FROM active_assets)

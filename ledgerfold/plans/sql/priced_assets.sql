-- The assets that get market prices.
SELECT asset_id, ticker, fx_pair
FROM quotable_assets
JOIN screened_tickers USING (ticker)
WHERE status = 'ok' AND fx_pair <> ''

-- The active holdings that get no market prices, and why.
SELECT owner_id, asset_id, ticker, total_quantity,
       CASE WHEN status = 'ok' THEN 'no_fx_pair' ELSE status END AS reason
FROM active_assets
JOIN screened_tickers USING (ticker)
WHERE asset_id NOT IN (SELECT asset_id FROM priced_assets)

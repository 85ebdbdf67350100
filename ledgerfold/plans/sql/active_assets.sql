-- The positive balances in assets with a ticker.
SELECT owner_id, asset_id, asset_name, ticker, total_quantity, fx_pair
FROM net_positions
JOIN quotable_assets USING (asset_id)

-- The registered assets with a ticker.
SELECT asset_id, asset_name, ticker, fx_pair FROM asset_register WHERE ticker <> ''

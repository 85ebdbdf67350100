-- The rate on each trade's own date, inverted for the dollar.
SELECT txn_seq, trade_date, a.fx_pair,
       CASE WHEN a.fx_pair = 'EURUSD=X' THEN 1 / nullif(r.rate, 0) ELSE r.rate END AS rate
FROM asset_transactions
LEFT JOIN asset_register a USING (asset_id)
LEFT JOIN load_fx_rates r ON r.fx_pair = a.fx_pair AND quote_date = trade_date

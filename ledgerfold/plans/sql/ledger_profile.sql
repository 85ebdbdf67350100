-- The size and span of every owner's ledger.
SELECT owner_id, count(*) AS trades, min(trade_date) AS first_trade_date,
       max(trade_date) AS last_trade_date,
       (SELECT count(*) FROM active_assets a WHERE a.owner_id = t.owner_id) AS active_count
FROM asset_transactions t
WHERE owner_id IS NOT NULL
GROUP BY owner_id

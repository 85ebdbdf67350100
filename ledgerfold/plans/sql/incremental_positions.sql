-- End-of-day positions from one pass over the whole ledger.
SELECT owner_id, asset_id, trade_date, count(*) AS trades, sum(quantity) AS net_quantity,
       last(position_after ORDER BY txn_seq) AS closing_quantity
FROM ordered_trades
GROUP BY ALL

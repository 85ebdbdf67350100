-- The active holdings once the whole ledger has arrived.
SELECT owner_id, asset_id, ticker, sum(quantity) AS total_quantity, count(*) AS trades
FROM active_transactions
GROUP BY ALL

-- The positive balances.
SELECT owner_id, asset_id, sum(quantity) AS total_quantity
FROM asset_transactions
WHERE owner_id IS NOT NULL AND asset_id IS NOT NULL
GROUP BY ALL
HAVING sum(quantity) > 0

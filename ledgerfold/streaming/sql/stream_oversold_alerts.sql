-- The rows that take a position below zero, in booking order.
WITH positions AS (
    SELECT *, sum(quantity) OVER (PARTITION BY owner_id, asset_id ORDER BY booked_at, txn_seq)
              AS position_after
    FROM asset_transactions
    WHERE owner_id IS NOT NULL AND asset_id IS NOT NULL AND quantity IS NOT NULL
)
SELECT txn_seq, owner_id, asset_id, position_after - quantity AS position_before, position_after
FROM positions
WHERE position_before >= 0 AND position_after < 0

-- The position after every dated row that has a quantity.
SELECT txn_seq, owner_id, asset_id, trade_date, quantity,
       CASE WHEN quantity IS NOT NULL
            THEN sum(quantity) OVER (PARTITION BY owner_id, asset_id ORDER BY trade_date, txn_seq)
       END AS cumulative_quantity
FROM asset_transactions
WHERE owner_id IS NOT NULL AND asset_id IS NOT NULL AND trade_date IS NOT NULL

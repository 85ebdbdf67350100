-- Every owner's five latest rows.
SELECT owner_id,
       CAST(row_number() OVER (
           PARTITION BY owner_id ORDER BY trade_date DESC NULLS LAST, txn_seq DESC
       ) AS INTEGER) AS recency,
       txn_seq, asset_id, trade_date, quantity, amount
FROM finite_ledger
WHERE owner_id IS NOT NULL
QUALIFY recency <= 5

-- The rows that move a position on a known day, numbered, with the position after each.
SELECT *, row_number() OVER so_far AS trade_no, sum(quantity) OVER so_far AS position_after
FROM finite_ledger
WHERE owner_id IS NOT NULL AND asset_id IS NOT NULL
  AND trade_date IS NOT NULL AND quantity IS NOT NULL
WINDOW so_far AS (PARTITION BY owner_id, asset_id ORDER BY trade_date, txn_seq)

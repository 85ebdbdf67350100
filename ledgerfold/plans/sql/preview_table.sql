-- The first five entries of the ledger.
SELECT * FROM finite_ledger ORDER BY txn_seq LIMIT 5

-- Rows and net amount per asset.
SELECT asset_id, count(*) AS transaction_count, sum(amount) AS total_amount
FROM finite_ledger
GROUP BY asset_id

-- Buying and selling per month of 2025 in the holdings that the ownership register lists.
SELECT CAST(date_trunc('month', trade_date) AS DATE) AS trade_month,
       CASE WHEN quantity > 0 THEN 'buy' ELSE 'sell' END AS side,
       count(*) AS trades, count(DISTINCT owner_id) AS owners, sum(amount) AS total_amount
FROM finite_ledger t
WHERE trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND quantity <> 0
  AND EXISTS (FROM asset_owner o WHERE o.owner_id = t.owner_id AND o.asset_id = t.asset_id)
GROUP BY ALL

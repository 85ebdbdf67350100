-- The net change, highest position and first price of every holding's trade dates.
SELECT r.owner_id, r.asset_id, r.trade_date, sum(r.quantity) AS net_quantity,
       max(r.cumulative_quantity) AS peak_quantity,
       first(t.price_eur ORDER BY txn_seq) AS first_price_eur
FROM running_quantity r
JOIN finite_ledger t USING (txn_seq)
GROUP BY ALL

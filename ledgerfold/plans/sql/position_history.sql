-- Every active holding's latest peak position on each of its owner's trade dates.
WITH dates AS (
    SELECT DISTINCT owner_id, trade_date FROM active_transactions WHERE trade_date IS NOT NULL
)
SELECT owner_id, asset_id, trade_date,
       last_value(peak_quantity IGNORE NULLS) OVER (
           PARTITION BY owner_id, asset_id ORDER BY trade_date
       ) AS quantity
FROM active_assets
JOIN dates USING (owner_id)
LEFT JOIN trade_day_positions USING (owner_id, asset_id, trade_date)

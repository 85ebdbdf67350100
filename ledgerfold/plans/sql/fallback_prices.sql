-- The latest first-of-day trade price up to the anchor, for holdings without market prices.
WITH filled AS (
    SELECT owner_id, asset_id, trade_date AS anchor_date,
           last_value(first_price_eur IGNORE NULLS) OVER (
               PARTITION BY owner_id, asset_id ORDER BY trade_date
           ) AS price_eur
    FROM position_history
    LEFT JOIN trade_day_positions USING (owner_id, asset_id, trade_date)
)
SELECT owner_id, asset_id, report_date, price_eur
FROM daily_positions
LEFT JOIN filled USING (owner_id, asset_id, anchor_date)
WHERE asset_id NOT IN (SELECT asset_id FROM priced_assets)

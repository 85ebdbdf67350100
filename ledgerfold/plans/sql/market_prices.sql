-- The price of every priced holding on its owner's days.
SELECT owner_id, asset_id, report_date, coalesce(price_eur, 0) AS price_eur
FROM active_assets
JOIN priced_assets USING (asset_id)
JOIN owner_calendars USING (owner_id)
LEFT JOIN eur_prices USING (asset_id, report_date)

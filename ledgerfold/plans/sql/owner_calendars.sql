-- The days on which at least one of an owner's assets has a euro price.
SELECT DISTINCT owner_id, report_date FROM active_assets JOIN eur_prices USING (asset_id)

-- Raw registrations with their raw identifiers and instrument.
SELECT o.owner_id, a.asset_id, a.asset_name, a.ticker, a.fx_pair, i.instrument
FROM asset_owner o
JOIN asset_ids a ON a.asset_id = o.asset_id
LEFT JOIN asset_info i ON i.asset_id = a.asset_id
WHERE o.owner_id IS NOT NULL

-- Raw classifications with their raw registrations.
SELECT i.asset_name, i.asset_id, i.currency, o.owner_id, o.bank
FROM asset_info i
JOIN asset_owner o ON o.asset_id = i.asset_id

-- The ledger rows of active holdings.
SELECT t.* EXCLUDE (booked_at), a.ticker
FROM finite_ledger t
JOIN active_assets a ON a.owner_id = t.owner_id AND a.asset_id = t.asset_id

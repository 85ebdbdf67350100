-- The ledger rows that each well-formed request asks for.
SELECT request_id, t.* EXCLUDE (booked_at)
FROM parsed_requests r
JOIN finite_ledger t ON t.owner_id = r.owner_id
WHERE start_ok AND end_ok
  AND (r.asset_id IS NULL OR r.asset_id = t.asset_id)
  AND (start_day IS NULL OR trade_date >= start_day)
  AND (end_day IS NULL OR trade_date <= end_day)

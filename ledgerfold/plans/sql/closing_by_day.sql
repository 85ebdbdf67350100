-- Every holding's end-of-day position on every report day.
SELECT h.owner_id, h.asset_id, report_date, day_no, coalesce(closing_quantity, 0) AS position
FROM (
    SELECT DISTINCT owner_id, asset_id
    FROM asset_transactions
    WHERE owner_id IS NOT NULL AND asset_id IS NOT NULL
) h
JOIN trading_calendar ON true
ASOF LEFT JOIN incremental_positions p
       ON p.owner_id = h.owner_id AND p.asset_id = h.asset_id AND report_date >= trade_date

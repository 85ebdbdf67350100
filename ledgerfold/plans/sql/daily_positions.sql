-- Every active holding's position on the latest report day on which its owner traded.
WITH anchored AS (
    SELECT c.owner_id, report_date,
           max(trade_date) OVER (PARTITION BY c.owner_id ORDER BY report_date) AS anchor_date
    FROM owner_calendars c
    LEFT JOIN (SELECT DISTINCT owner_id, trade_date FROM position_history) t
           ON t.owner_id = c.owner_id AND trade_date = report_date
)
SELECT a.owner_id, a.asset_id, report_date, anchor_date,
       CAST(round(coalesce(quantity, 0), 2) AS DECIMAL(38, 2)) AS quantity
FROM active_assets a
JOIN anchored USING (owner_id)
LEFT JOIN position_history p
       ON p.owner_id = a.owner_id AND p.asset_id = a.asset_id AND p.trade_date = anchor_date

-- Each asset's holders on every report day, against those of the day before.
WITH positions AS (
    SELECT *, position > 0 AS holds,
           lag(position > 0, 1, false) OVER (PARTITION BY owner_id, asset_id ORDER BY day_no) AS held
    FROM closing_by_day
), days AS (
    SELECT asset_id, report_date, count(*) FILTER (holds) AS holders,
           count(*) FILTER (NOT held) AS new_holders, count(*) FILTER (NOT holds) AS lost_holders,
           coalesce(sum(position) FILTER (holds), 0) AS quantity,
           first(owner_id ORDER BY position DESC, owner_id) FILTER (holds) AS top_owner_id,
           max(position) FILTER (holds) AS top_quantity
    FROM positions
    WHERE report_date >= DATE '2025-01-01' AND (holds OR held)
    GROUP BY ALL
)
SELECT days.* EXCLUDE (top_owner_id, top_quantity),
       CAST(quantity AS DOUBLE) * price_eur AS value_eur, top_owner_id, top_quantity
FROM days
LEFT JOIN asof_prices USING (asset_id, report_date)

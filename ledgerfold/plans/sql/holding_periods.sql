-- Each day on which a position turns positive, with the next day on which it no longer is.
WITH openings AS (
    SELECT owner_id, asset_id, trade_date AS opened_on,
           min(trade_date) FILTER (closing_quantity <= 0) OVER (
               by_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
           ) AS closed_on
    FROM incremental_positions
    WINDOW by_date AS (PARTITION BY owner_id, asset_id ORDER BY trade_date)
    QUALIFY closing_quantity > 0 AND closing_quantity <= net_quantity
)
SELECT owner_id, asset_id, opened_on, closed_on,
       CAST(closed_on - opened_on AS INTEGER) AS days_held,
       max(closing_quantity) AS peak_quantity, CAST(sum(trades) AS BIGINT) AS trades
FROM openings
JOIN incremental_positions USING (owner_id, asset_id)
WHERE trade_date BETWEEN opened_on AND coalesce(closed_on, trade_date)
GROUP BY ALL

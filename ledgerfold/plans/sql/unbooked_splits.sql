-- The owners who held an asset before a split and got no free units within a week of the others.
WITH free_units AS (
    SELECT owner_id, asset_id, trade_date, CAST(sum(quantity) AS DOUBLE) AS free
    FROM ordered_trades
    WHERE price_eur = 0
    GROUP BY ALL
    HAVING free <> 0
), split_days AS (
    SELECT asset_id, trade_date, quantile_disc(1 + free / opening, 0.5) AS ratio, count(*) AS n,
           list(owner_id) AS owners,
           trade_date - lag(trade_date) OVER (PARTITION BY asset_id ORDER BY trade_date) AS pause
    FROM (
        SELECT *, CAST(closing_quantity - net_quantity AS DOUBLE) AS opening
        FROM incremental_positions
    )
    JOIN free_units USING (owner_id, asset_id, trade_date)
    WHERE opening > 0 AND opening + free > 0
    GROUP BY asset_id, trade_date
), splits AS (
    SELECT asset_id, first(trade_date ORDER BY n DESC, trade_date) AS split_date,
           first(ratio ORDER BY n DESC, trade_date) AS ratio,
           list_unique(flatten(list(owners))) AS booked_by,
           min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM (
        SELECT *, count(*) FILTER (pause > 7) OVER (PARTITION BY asset_id ORDER BY trade_date) AS no
        FROM split_days
    )
    GROUP BY asset_id, no
    HAVING booked_by >= 3
), holders AS (
    SELECT owner_id, splits.*, sum(quantity) AS quantity
    FROM splits
    JOIN ordered_trades USING (asset_id)
    WHERE trade_date < split_date
    GROUP BY ALL
)
SELECT * EXCLUDE (first_day, last_day), CAST(quantity AS DOUBLE) * (ratio - 1) AS missing_quantity
FROM holders h
WHERE quantity > 0 AND NOT EXISTS (
    FROM free_units f
    WHERE f.owner_id = h.owner_id AND f.asset_id = h.asset_id
      AND f.trade_date BETWEEN first_day - 7 AND last_day + 7
)

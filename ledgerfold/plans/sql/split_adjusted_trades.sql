-- Trades scaled by the product of their holding's later split ratios.
WITH ratios AS (
    SELECT *, CASE WHEN price_eur = 0 AND position_after > 0 AND position_after > quantity
                   THEN CAST(position_after AS DOUBLE) / CAST(position_after - quantity AS DOUBLE)
              END AS ratio
    FROM ordered_trades
)
SELECT txn_seq, owner_id, asset_id, trade_date,
       coalesce(product(ratio) OVER (PARTITION BY owner_id, asset_id ORDER BY trade_no DESC), 1)
           AS split_factor,
       CAST(quantity AS DOUBLE) * split_factor AS adjusted_quantity,
       price_eur / split_factor AS adjusted_price_eur
FROM ratios
QUALIFY ratio IS NULL

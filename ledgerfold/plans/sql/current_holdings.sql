-- Open holdings at the latest market price, or else at their latest trade price.
WITH quoted AS (
    SELECT asset_id, arg_max(price_eur, report_date) AS market_price FROM asof_prices GROUP BY ALL
), traded AS (
    SELECT owner_id, asset_id, last(price_eur ORDER BY trade_date, txn_seq) AS trade_price
    FROM finite_ledger
    WHERE price_eur > 0 AND trade_date IS NOT NULL
    GROUP BY ALL
), priced AS (
    SELECT owner_id, asset_id, total_quantity AS quantity,
           coalesce(market_price, trade_price) AS price_eur,
           CASE WHEN market_price IS NOT NULL THEN 'market'
                WHEN trade_price IS NOT NULL THEN 'trade' ELSE 'none' END AS price_source,
           CAST(total_quantity AS DOUBLE) * price_eur AS value_eur
    FROM net_positions
    LEFT JOIN quoted USING (asset_id)
    LEFT JOIN traded USING (owner_id, asset_id)
)
SELECT *, value_eur / sum(value_eur) OVER (PARTITION BY owner_id) AS weight FROM priced

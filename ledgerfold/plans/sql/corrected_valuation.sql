-- The valuation from end-of-day positions and as-of prices.
WITH days AS (
    SELECT owner_id, asset_id, report_date, CAST(round(position, 2) AS DECIMAL(38, 2)) AS quantity,
           asset_id IN (SELECT asset_id FROM priced_assets) AS is_priced
    FROM closing_by_day
    JOIN quotable_assets USING (asset_id)
    LEFT JOIN net_positions USING (owner_id, asset_id)
    WHERE report_date >= DATE '2025-01-01'
    QUALIFY total_quantity > 0 OR max(position) OVER (PARTITION BY owner_id, asset_id) > 0
), trade_prices AS (
    SELECT owner_id, asset_id, trade_date, arg_min(price_eur, txn_seq) AS price_eur
    FROM finite_ledger
    WHERE price_eur > 0 AND trade_date IS NOT NULL
    GROUP BY ALL
), priced AS (
    SELECT d.*, CASE WHEN is_priced THEN coalesce(m.price_eur, 0) ELSE t.price_eur END AS price,
           price * CAST(quantity AS DOUBLE) AS exact_value
    FROM days d
    LEFT JOIN asof_prices m USING (asset_id, report_date)
    ASOF LEFT JOIN trade_prices t
           ON t.owner_id = d.owner_id AND t.asset_id = d.asset_id AND d.report_date >= trade_date
), totals AS (
    SELECT owner_id, report_date,
           round(coalesce(fsum(exact_value ORDER BY abs(exact_value) DESC), 0) * 100) / 100 + 0
               AS total_eur
    FROM priced
    GROUP BY ALL
)
SELECT owner_id, report_date, asset_id, quantity, price AS price_eur,
       CASE WHEN is_priced THEN 'market' ELSE 'trade' END AS price_source,
       round(exact_value * 100) / 100 + 0 AS value_eur, total_eur,
       round(value_eur / nullif(total_eur, 0) * 100 * 100) / 100 + 0 AS weight_pct
FROM priced
JOIN totals USING (owner_id, report_date)

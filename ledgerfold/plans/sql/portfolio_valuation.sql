-- Price times quantity, the day's total, and the weight from the rounded figures.
WITH prices AS (
    SELECT *, 'market' AS price_source FROM market_prices
    UNION ALL
    SELECT *, 'trade' FROM fallback_prices
), priced AS (
    SELECT *, price_eur * CAST(quantity AS DOUBLE) AS exact_value
    FROM daily_positions
    JOIN prices USING (owner_id, asset_id, report_date)
), totals AS (
    SELECT owner_id, report_date,
           round(coalesce(fsum(exact_value ORDER BY abs(exact_value) DESC), 0) * 100) / 100 + 0
               AS total_eur
    FROM priced
    GROUP BY ALL
)
SELECT owner_id, report_date, asset_id, asset_name, quantity, price_eur, price_source,
       round(exact_value * 100) / 100 + 0 AS value_eur, total_eur,
       round(value_eur / nullif(total_eur, 0) * 100 * 100) / 100 + 0 AS weight_pct
FROM priced
JOIN totals USING (owner_id, report_date)
JOIN quotable_assets USING (asset_id)

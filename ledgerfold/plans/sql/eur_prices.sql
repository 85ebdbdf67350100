-- Closes carried along the calendar and divided by the same day's rate.
WITH aligned AS (
    SELECT asset_id, fx_pair, report_date,
           coalesce(last_value(close_price IGNORE NULLS) OVER (
               PARTITION BY asset_id ORDER BY report_date
           ), 0) AS close_price
    FROM priced_assets a
    JOIN trading_calendar ON report_date >= DATE '2025-01-01'
    LEFT JOIN load_price_bars b ON b.ticker = a.ticker AND b.quote_date = report_date
), rates AS (
    SELECT fx_pair, quote_date AS report_date, rate FROM load_fx_rates WHERE fx_pair <> 'EUREUR=X'
    UNION ALL
    SELECT 'EUREUR=X', report_date, 1 FROM trading_calendar
)
SELECT asset_id, report_date, close_price, rate,
       coalesce(close_price / nullif(rate, 0), 0) AS price_eur
FROM aligned
JOIN rates USING (fx_pair, report_date)

-- The latest download of every pair and day, and whether the day is a report day.
SELECT fx_pair, quote_date, CASE WHEN isfinite(rate) THEN rate END AS rate, fetched_at,
       quote_date IN (SELECT report_date FROM trading_calendar) AS on_calendar
FROM fx_rates
QUALIFY row_number() OVER (PARTITION BY fx_pair, quote_date ORDER BY fetched_at DESC) = 1

-- Unquoted report days, grouped by the quoted day before them.
WITH days AS (
    SELECT t.ticker, report_date, close_price,
           count(close_price) OVER by_date AS quotes_so_far,
           last_value(close_price IGNORE NULLS) OVER by_date AS carried_close
    FROM (SELECT DISTINCT ticker FROM price_bars) t
    JOIN trading_calendar ON true
    LEFT JOIN load_price_bars b ON b.ticker = t.ticker AND quote_date = report_date
    WINDOW by_date AS (PARTITION BY t.ticker ORDER BY report_date)
)
SELECT ticker, min(report_date) AS gap_start, max(report_date) AS gap_end, count(*) AS gap_days,
       carried_close, gap_end = (SELECT max(report_date) FROM trading_calendar) AS ongoing
FROM days
WHERE close_price IS NULL AND quotes_so_far > 0
GROUP BY ticker, quotes_so_far, carried_close

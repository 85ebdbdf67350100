-- The latest usable close over the latest usable rate, on every report day.
WITH rates AS (
    SELECT fx_pair, quote_date, rate FROM load_fx_rates WHERE rate > 0 AND fx_pair <> 'EUREUR=X'
    UNION ALL
    SELECT 'EUREUR=X', report_date, 1 FROM trading_calendar
)
SELECT asset_id, report_date, close_price, b.quote_date AS close_date, rate,
       close_price / rate AS price_eur,
       price_eur / lag(close_price / rate) OVER (PARTITION BY asset_id ORDER BY report_date)
           AS growth
FROM (FROM quotable_assets JOIN trading_calendar ON fx_pair <> '') a
ASOF JOIN (FROM load_price_bars WHERE close_price > 0) b
       ON b.ticker = a.ticker AND report_date >= b.quote_date
ASOF JOIN rates r ON r.fx_pair = a.fx_pair AND report_date >= r.quote_date

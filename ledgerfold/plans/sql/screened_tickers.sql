-- The null screen of every registered ticker since the start date.
SELECT t.ticker, count(quote_date) AS bars, count(quote_date) - count(close_price) AS null_closes,
       null_closes / nullif(bars, 0) AS null_ratio,
       CASE WHEN bars = 0 THEN 'no_data' WHEN null_closes * 5 > bars * 4 THEN 'too_sparse'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT ticker FROM quotable_assets) t
LEFT JOIN load_price_bars b ON b.ticker = t.ticker AND quote_date >= DATE '2025-01-01'
GROUP BY t.ticker

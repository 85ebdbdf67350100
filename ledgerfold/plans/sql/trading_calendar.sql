-- The report days, numbered from 1.
SELECT quote_date AS report_date, row_number() OVER (ORDER BY quote_date) AS day_no
FROM fx_rates
WHERE fx_pair = 'EURUSD=X'
GROUP BY quote_date

-- Growth, volatility and falls from the running peak.
WITH falls AS (
    SELECT *, 1 - growth_index / greatest(
               1, max(growth_index) OVER (PARTITION BY owner_id ORDER BY report_date)
           ) AS drawdown
    FROM portfolio_returns
)
SELECT owner_id, count(*) AS return_days, arg_max(growth_index, report_date) AS total_growth,
       stddev_samp(ln(growth)) * sqrt(252) AS volatility, max(drawdown) AS max_drawdown,
       arg_max(drawdown, report_date) AS current_drawdown
FROM falls
GROUP BY owner_id

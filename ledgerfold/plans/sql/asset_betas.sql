-- Each asset's returns regressed on the daily median return.
WITH returns AS (
    SELECT asset_id, ln(growth) AS own, median(ln(growth)) OVER (PARTITION BY report_date) AS market
    FROM asof_prices
    WHERE growth IS NOT NULL
)
SELECT asset_id, count(*) AS return_days, stddev_samp(own) * sqrt(252) AS volatility,
       CASE WHEN max(market) > min(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN max(market) > min(market) AND max(own) > min(own) THEN corr(own, market) ^ 2 END
           AS r_squared
FROM returns
GROUP BY asset_id
HAVING count(*) >= 60

-- The closes that are not positive or far from the median of their neighbours.
SELECT ticker, quote_date, close_price,
       median(close_price) OVER (
           PARTITION BY ticker ORDER BY quote_date
           ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
       ) AS neighbour_median,
       CASE WHEN close_price <= 0 THEN 'not_positive'
            WHEN neighbour_median > 0 AND close_price > 3 * neighbour_median THEN 'high'
            WHEN 3 * close_price < neighbour_median THEN 'low' END AS reason
FROM load_price_bars
WHERE close_price IS NOT NULL
QUALIFY reason IS NOT NULL

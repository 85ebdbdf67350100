-- The bars on which the 50-bar average has changed sides with the 200-bar one.
SELECT ticker, quote_date, CASE WHEN ma_50 > ma_200 THEN 'above' ELSE 'below' END AS direction,
       close_price, ma_50, ma_200,
       (SELECT count(DISTINCT owner_id) FROM active_assets a WHERE a.ticker = m.ticker) AS owners
FROM moving_averages m
WHERE abs(ma_50 - ma_200) > 1e-9 * greatest(abs(ma_50), abs(ma_200))
QUALIFY (ma_50 > ma_200) <> lag(ma_50 > ma_200) OVER (PARTITION BY ticker ORDER BY quote_date)

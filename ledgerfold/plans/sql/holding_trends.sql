-- Moving averages within the report range, for every holder of the ticker.
SELECT owner_id, asset_id, asset_name, series.* EXCLUDE (ticker)
FROM active_assets a
JOIN (
    SELECT ticker, quote_date, close_price,
           CASE WHEN count(close_price) OVER w20 = 20 THEN avg(close_price) OVER w20 END AS ma_20,
           CASE WHEN count(close_price) OVER w50 = 50 THEN avg(close_price) OVER w50 END AS ma_50,
           CASE WHEN count(close_price) OVER w200 = 200 THEN avg(close_price) OVER w200 END
               AS ma_200
    FROM ohlcv_range
    WINDOW w20 AS (PARTITION BY ticker ORDER BY quote_date ROWS 19 PRECEDING),
           w50 AS (PARTITION BY ticker ORDER BY quote_date ROWS 49 PRECEDING),
           w200 AS (PARTITION BY ticker ORDER BY quote_date ROWS 199 PRECEDING)
) series ON series.ticker = a.ticker

-- The last point of a moving average computed in full for every request, holding and period.
WITH wanted AS (
    SELECT request_id, owner_id, coalesce(start_day, DATE '2025-01-01') AS start_day,
           unnest(list_distinct(coalesce(ma_periods, [20, 50, 200]))) AS period
    FROM parsed_requests
    WHERE start_ok
      AND coalesce(len(list_filter(ma_periods, lambda p: p IS NULL OR p < 1)), 0) = 0
), averaged AS (
    SELECT request_id, asset_id, period, quote_date, close_price,
           CASE WHEN count(close_price) OVER recent = period THEN avg(close_price) OVER recent END
               AS average
    FROM wanted
    JOIN active_assets USING (owner_id)
    JOIN load_price_bars USING (ticker)
    WHERE quote_date >= start_day AND quote_date < DATE '2025-12-31'
    WINDOW recent AS (
        PARTITION BY request_id, asset_id, period ORDER BY quote_date ROWS period - 1 PRECEDING
    )
)
SELECT request_id, asset_id, period, max(quote_date) AS quote_date,
       arg_max_null(close_price, quote_date) AS close_price,
       arg_max_null(average, quote_date) AS moving_average, count(average) AS points
FROM averaged
GROUP BY ALL

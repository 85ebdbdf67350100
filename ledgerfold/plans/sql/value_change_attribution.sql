-- Price, currency and trading effects between consecutive month ends.
WITH ends AS (
    SELECT owner_id, report_date, CAST(position AS DOUBLE) AS q1, close_price AS c1, rate AS r1,
           CAST(lag(position) OVER months AS DOUBLE) AS q0, lag(close_price) OVER months AS c0,
           lag(rate) OVER months AS r0
    FROM closing_by_day
    JOIN asof_prices USING (asset_id, report_date)
    WHERE report_date IN (
        SELECT max(report_date) FROM trading_calendar GROUP BY date_trunc('month', report_date)
    )
    WINDOW months AS (PARTITION BY owner_id, asset_id ORDER BY report_date)
)
SELECT owner_id, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
       sum(q0 * c0 / r0) AS start_eur, sum(q0 * (c1 - c0) / r0) AS price_effect_eur,
       sum(q0 * c1 * (1 / r1 - 1 / r0)) AS fx_effect_eur,
       sum((q1 - q0) * c1 / r1) AS trading_effect_eur, sum(q1 * c1 / r1) AS end_eur
FROM ends
WHERE c0 IS NOT NULL AND (q0 <> 0 OR q1 <> 0)
GROUP BY ALL

-- Each owner's monthly return against that of all owners, by industry weights and by selection.
WITH ends AS (
    SELECT owner_id, coalesce(industry, '') AS industry,
           CAST(date_trunc('month', report_date) AS DATE) AS report_month,
           CAST(lag(position) OVER months AS DOUBLE) * lag(price_eur) OVER months AS stake,
           price_eur / lag(price_eur) OVER months - 1 AS change
    FROM closing_by_day
    JOIN asof_prices USING (asset_id, report_date)
    LEFT JOIN asset_classes USING (asset_id)
    WHERE report_date IN (
        SELECT max(report_date) FROM trading_calendar GROUP BY date_trunc('month', report_date)
    )
    WINDOW months AS (PARTITION BY owner_id, asset_id ORDER BY report_date)
    QUALIFY stake > 0
), shares AS (
    SELECT owner_id, report_month, industry, sum(stake * change) / sum(stake) AS r,
           sum(stake) / sum(sum(stake)) OVER (PARTITION BY owner_id, report_month) AS w
    FROM ends
    GROUP BY report_month, industry, ROLLUP (owner_id)
)
SELECT o.owner_id, o.report_month, sum(own.w * own.r) AS owner_return,
       sum(pool.w * pool.r) AS benchmark_return,
       sum((coalesce(own.w, 0) - pool.w) * pool.r) AS allocation_effect,
       sum(own.w * (own.r - pool.r)) AS selection_effect
FROM (SELECT DISTINCT owner_id, report_month FROM ends) o
JOIN shares pool ON pool.report_month = o.report_month AND pool.owner_id IS NULL
LEFT JOIN shares own ON own.owner_id = o.owner_id AND own.report_month = o.report_month
                    AND own.industry = pool.industry
GROUP BY ALL

-- The valuation on each owner's last report day of a month.
WITH ends AS (
    SELECT owner_id, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
           max(report_date) AS report_date
    FROM owner_calendars
    GROUP BY ALL
)
SELECT owner_id, report_month, asset_id, report_date, quantity, value_eur, total_eur, weight_pct,
       lag(value_eur) OVER (PARTITION BY owner_id, asset_id ORDER BY report_date)
           AS previous_value_eur
FROM portfolio_valuation
JOIN ends USING (owner_id, report_date)

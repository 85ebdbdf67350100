-- How each owner of the ledger fares in the main run.
WITH owners AS (
    SELECT owner_id, count(report_date) AS report_days, active_count AS holdings,
           max(report_date) AS last_date, arg_max(total_eur, report_date) AS last_total_eur
    FROM ledger_profile
    LEFT JOIN portfolio_totals USING (owner_id)
    GROUP BY ALL
)
SELECT owner_id,
       CASE WHEN holdings = 0 THEN 'empty' WHEN report_days = 0 THEN 'no_prices' ELSE 'ok' END
           AS status,
       holdings, report_days, last_date, last_total_eur
FROM owners

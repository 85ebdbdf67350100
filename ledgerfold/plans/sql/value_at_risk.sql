-- The worst twentieth of the losses that the last 250 days would bring today's holdings.
WITH losses AS (
    SELECT owner_id, sum(value_eur) AS exposure_eur,
           sum(value_eur * (1 - coalesce(growth, 1))) AS loss
    FROM current_holdings
    JOIN (FROM trading_calendar ORDER BY day_no DESC LIMIT 250) ON price_source = 'market'
    LEFT JOIN asof_prices USING (asset_id, report_date)
    GROUP BY owner_id, report_date
), worst AS (
    SELECT *, count(*) OVER (PARTITION BY owner_id) AS window_days
    FROM losses
    QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY loss DESC) <= ceil(window_days / 20)
)
SELECT owner_id, max(exposure_eur) AS exposure_eur, window_days, min(loss) AS var_eur,
       avg(loss) AS shortfall_eur
FROM worst
GROUP BY ALL

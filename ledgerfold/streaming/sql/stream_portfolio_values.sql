-- Active holdings at the latest usable close and rate.
WITH closes AS (
    SELECT ticker, arg_max(close_price, quote_date) AS close_price
    FROM load_price_bars
    WHERE close_price > 0
    GROUP BY ticker
), rates AS (
    SELECT fx_pair, arg_max(rate, quote_date) AS rate
    FROM load_fx_rates
    WHERE rate > 0 AND fx_pair <> 'EUREUR=X'
    GROUP BY fx_pair
    UNION ALL
    SELECT 'EUREUR=X', 1
)
SELECT owner_id, count(*) AS holdings, count(*) - count(close_price / rate) AS unpriced_holdings,
       coalesce(sum(CAST(total_quantity AS DOUBLE) * close_price / rate), 0) AS total_eur
FROM active_assets
LEFT JOIN closes USING (ticker)
LEFT JOIN rates USING (fx_pair)
GROUP BY owner_id

-- The trades that were not converted, are over 5% and a cent off, or have no rate to be checked by.
WITH converted AS (
    SELECT txn_seq, owner_id, asset_id, trade_date, a.fx_pair, price_fx, price_eur,
           price_fx / CASE WHEN a.fx_pair = 'EUREUR=X' THEN 1 ELSE (
               SELECT arg_max(rate, quote_date)
               FROM load_fx_rates r
               WHERE r.fx_pair = a.fx_pair AND quote_date <= trade_date AND rate > 0
           ) END AS expected_price_eur
    FROM finite_ledger
    JOIN asset_register a USING (asset_id)
    WHERE price_fx > 0 AND price_eur > 0 AND a.fx_pair <> ''
)
SELECT *,
       CASE WHEN price_eur = price_fx AND expected_price_eur IS DISTINCT FROM price_fx
                THEN 'unconverted'
            WHEN expected_price_eur IS NULL THEN 'no_rate'
            WHEN abs(price_eur - expected_price_eur) > 0.05 * expected_price_eur + 0.01
                THEN 'wrong_rate'
       END AS cause
FROM converted
WHERE cause IS NOT NULL

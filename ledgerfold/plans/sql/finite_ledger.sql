-- The ledger with NaN and the infinities as null.
SELECT * REPLACE (
    CASE WHEN isfinite(price_fx) THEN price_fx END AS price_fx,
    CASE WHEN isfinite(price_eur) THEN price_eur END AS price_eur,
    CASE WHEN isfinite(amount) THEN amount END AS amount
)
FROM asset_transactions

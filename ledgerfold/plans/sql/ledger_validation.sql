-- Every check that a ledger row fails.
WITH checked AS (
    SELECT txn_seq, [
        CASE WHEN owner_id IS NULL OR t.asset_id IS NULL OR trade_date IS NULL OR quantity IS NULL
             THEN 'missing_field' END,
        CASE WHEN t.asset_id IS NOT NULL AND r.asset_id IS NULL THEN 'unknown_asset' END,
        CASE WHEN price_eur IS NULL OR price_eur < 0 THEN 'bad_price' END,
        CASE WHEN (quantity > 0 AND amount < 0) OR (quantity < 0 AND amount > 0)
             THEN 'sign_mismatch' END,
        CASE WHEN t.asset_name <> r.asset_name THEN 'name_mismatch' END,
        CASE WHEN txn_seq > min(txn_seq) OVER (
                 PARTITION BY event_type, t.asset_id, owner_id, t.asset_name, trade_date, quantity,
                              price_fx, price_eur, amount
             ) THEN 'double_booking' END
    ] AS names
    FROM finite_ledger t
    LEFT JOIN asset_register r ON r.asset_id = t.asset_id
)
SELECT txn_seq, check_name,
       CASE WHEN check_name IN ('missing_field', 'unknown_asset') THEN 'error' ELSE 'warning' END
           AS severity
FROM (SELECT txn_seq, unnest(names) AS check_name FROM checked)
WHERE check_name IS NOT NULL

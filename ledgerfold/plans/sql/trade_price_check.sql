-- The trades priced far from a fresh market price.
SELECT txn_seq, owner_id, t.asset_id, trade_date, t.price_eur, m.price_eur AS market_price_eur,
       t.price_eur / m.price_eur AS price_ratio
FROM finite_ledger t
ASOF JOIN asof_prices m ON m.asset_id = t.asset_id AND trade_date >= report_date
WHERE t.price_eur > 0 AND trade_date - close_date <= 7 AND price_ratio NOT BETWEEN 0.8 AND 1.25

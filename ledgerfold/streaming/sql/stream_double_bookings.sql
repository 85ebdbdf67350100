-- The rows booked within ten minutes of their preceding twin.
SELECT txn_seq, owner_id, asset_id, lag(txn_seq) OVER twins AS previous_txn_seq,
       (epoch_us(booked_at) - epoch_us(lag(booked_at) OVER twins)) / 1e6 AS gap_seconds
FROM finite_ledger
WINDOW twins AS (
    PARTITION BY event_type, asset_id, owner_id, asset_name, trade_date, quantity, price_fx,
                 price_eur, amount
    ORDER BY booked_at, txn_seq
)
QUALIFY gap_seconds <= 600

-- Buying and selling per asset and trade date.
SELECT asset_id, trade_date, count(*) AS trades,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS paid_eur,
       coalesce(-sum(amount) FILTER (amount < 0), 0) AS received_eur,
       count(*) FILTER (CAST(make_timestamp(epoch_us(booked_at)) AS DATE) > trade_date)
           AS late_trades
FROM finite_ledger
WHERE asset_id IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL

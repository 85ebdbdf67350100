-- Each trade with the first close of its day downloaded within 48 hours of its booking.
SELECT txn_seq, a.ticker, trade_date, arg_min(close_price, fetched_at) AS close_price,
       min(epoch_us(fetched_at) - epoch_us(booked_at)) / 1e6 AS wait_seconds
FROM asset_transactions
JOIN quotable_assets a USING (asset_id)
LEFT JOIN price_bars b
       ON b.ticker = a.ticker AND quote_date = trade_date AND isfinite(close_price)
      AND epoch_us(fetched_at) - epoch_us(booked_at) BETWEEN 0 AND 48 * 3600e6
WHERE trade_date IS NOT NULL
GROUP BY ALL

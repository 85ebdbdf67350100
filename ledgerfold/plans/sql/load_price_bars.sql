-- The latest download of every ticker and day.
SELECT ticker, quote_date,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       volume, fetched_at
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY ticker, quote_date ORDER BY fetched_at DESC) = 1

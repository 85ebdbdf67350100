-- Daily bars resampled to months.
SELECT ticker, CAST(date_trunc('month', quote_date) AS DATE) AS quote_month,
       first(open_price ORDER BY quote_date) FILTER (open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY quote_date) FILTER (close_price IS NOT NULL) AS close_price,
       max(quote_date) FILTER (close_price IS NOT NULL) AS close_date,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM load_price_bars
GROUP BY ALL

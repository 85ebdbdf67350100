-- Null closes, revisions and delays per ticker.
WITH downloads AS (
    SELECT ticker, quote_date, count(DISTINCT fetched_at) AS versions,
           CAST(make_timestamp(epoch_us(min(fetched_at))) AS DATE) AS first_fetched_on
    FROM price_bars
    WHERE quote_date >= DATE '2025-01-01'
    GROUP BY ALL
)
SELECT ticker, count(*) AS bars, count(*) - count(close_price) AS null_closes,
       count(*) FILTER (versions > 1) AS revised_bars,
       count(*) FILTER (first_fetched_on - quote_date > 1) AS late_bars,
       max(quote_date) AS last_quote_date,
       CASE WHEN null_closes * 5 > bars * 4 THEN 'too_sparse' ELSE 'ok' END AS status
FROM downloads
JOIN load_price_bars USING (ticker, quote_date)
GROUP BY ticker

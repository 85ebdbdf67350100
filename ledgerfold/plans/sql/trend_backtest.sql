-- The growth of each pair of averages as a trading rule, from a ticker's 201st sound close on.
WITH averaged AS (
    SELECT ticker, row_number() OVER days AS bar_no,
           close_price / lag(close_price) OVER days AS growth,
           MAP {1: close_price, 20: avg(close_price) OVER (days ROWS 19 PRECEDING),
                50: avg(close_price) OVER (days ROWS 49 PRECEDING),
                200: avg(close_price) OVER (days ROWS 199 PRECEDING)} AS ma
    FROM load_price_bars
    ANTI JOIN price_spikes USING (ticker, quote_date)
    WHERE close_price IS NOT NULL
    WINDOW days AS (PARTITION BY ticker ORDER BY quote_date)
), tested AS (
    SELECT *, bar_no >= 200 AND ma[fast_period] > 1.000000001 * ma[slow_period] AS signal
    FROM averaged, (
        VALUES (1, 20), (1, 50), (1, 200), (20, 50), (20, 200), (50, 200)
    ) rules(fast_period, slow_period)
), acted AS (
    SELECT *, lag(signal) OVER days AS invested, lag(signal, 2) OVER days AS was_invested
    FROM tested
    WINDOW days AS (PARTITION BY ticker, fast_period, slow_period ORDER BY bar_no)
)
SELECT ticker, fast_period, slow_period, count(*) AS test_days,
       count(*) FILTER (invested) AS invested_days,
       count(*) FILTER (invested AND NOT was_invested) AS entries,
       coalesce(product(growth) FILTER (invested), 1) AS rule_growth, product(growth) AS hold_growth
FROM acted
WHERE bar_no > 200
GROUP BY ALL

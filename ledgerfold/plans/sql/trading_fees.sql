-- Amounts less quantity times price per owner and year, where a fee explains the difference.
WITH fees AS (
    SELECT owner_id, CAST(year(trade_date) AS INTEGER) AS trade_year,
           CAST(quantity AS DOUBLE) * price_eur AS gross, amount - gross AS fee,
           0.01 * (1 + CAST(abs(quantity) AS DOUBLE) / 2) AS slack,
           fee BETWEEN -slack AND slack + 25 + 0.03 * abs(gross) AS is_fee
    FROM finite_ledger
    WHERE owner_id IS NOT NULL AND trade_date IS NOT NULL AND amount IS NOT NULL AND gross <> 0
)
SELECT owner_id, trade_year, count(*) FILTER (is_fee) AS trades,
       count(*) FILTER (NOT is_fee) AS unexplained_trades,
       coalesce(sum(abs(gross)) FILTER (is_fee), 0) AS turnover_eur,
       coalesce(sum(fee) FILTER (is_fee), 0) AS fees_eur,
       fees_eur / nullif(turnover_eur, 0) AS fee_share
FROM fees
GROUP BY owner_id, trade_year

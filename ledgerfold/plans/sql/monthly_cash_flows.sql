-- Money in and out for every month between an owner's first and last flow.
WITH flows AS (
    SELECT owner_id, CAST(date_trunc('month', trade_date) AS DATE) AS trade_month, amount
    FROM finite_ledger
    WHERE owner_id IS NOT NULL AND trade_date IS NOT NULL AND amount IS NOT NULL
), months AS (
    SELECT owner_id,
           CAST(unnest(generate_series(min(trade_month), max(trade_month), INTERVAL 1 MONTH))
                AS DATE) AS trade_month
    FROM flows
    GROUP BY owner_id
), sums AS (
    SELECT owner_id, trade_month, count(amount) AS trades,
           coalesce(sum(amount) FILTER (amount > 0), 0) AS paid_eur,
           coalesce(-sum(amount) FILTER (amount < 0), 0) AS received_eur
    FROM months
    LEFT JOIN flows USING (owner_id, trade_month)
    GROUP BY ALL
)
SELECT *, sum(paid_eur - received_eur) OVER (PARTITION BY owner_id ORDER BY trade_month)
          AS net_invested_eur
FROM sums

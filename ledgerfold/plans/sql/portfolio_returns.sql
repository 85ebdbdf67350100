-- The growth of the positions held since the previous report day.
WITH overnight AS (
    SELECT owner_id, report_date, price_eur, CAST(lag(position) OVER days AS DOUBLE) AS held,
           lag(price_eur) OVER days AS previous_price
    FROM closing_by_day
    JOIN asof_prices USING (asset_id, report_date)
    WINDOW days AS (PARTITION BY owner_id, asset_id ORDER BY report_date)
), summed AS (
    SELECT owner_id, report_date, sum(held * previous_price) AS opening_eur,
           sum(held * price_eur) / opening_eur AS growth
    FROM overnight
    WHERE held > 0 AND report_date >= DATE '2025-01-01'
    GROUP BY owner_id, report_date
)
SELECT *, product(growth) OVER (PARTITION BY owner_id ORDER BY report_date) AS growth_index
FROM summed

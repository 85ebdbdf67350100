-- The correlation of returns for pairs of assets with at least three common owners.
WITH pairs AS (
    SELECT a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS owners
    FROM active_assets a
    JOIN active_assets b ON a.owner_id = b.owner_id AND a.asset_id < b.asset_id
    GROUP BY ALL
    HAVING count(*) >= 3
), returns AS (
    SELECT asset_id, report_date, ln(growth) AS change
    FROM asof_prices
    WHERE growth IS NOT NULL AND report_date >= DATE '2025-01-01'
), measured AS (
    SELECT asset_a, asset_b, count(*) AS days,
           CASE WHEN count(*) >= 60 AND max(a.change) > min(a.change)
                 AND max(b.change) > min(b.change) THEN corr(a.change, b.change) END AS correlation
    FROM pairs
    JOIN returns a ON a.asset_id = asset_a
    JOIN returns b ON b.asset_id = asset_b AND b.report_date = a.report_date
    GROUP BY ALL
)
SELECT asset_a, asset_b, owners, coalesce(days, 0) AS common_days, correlation
FROM pairs
LEFT JOIN measured USING (asset_a, asset_b)

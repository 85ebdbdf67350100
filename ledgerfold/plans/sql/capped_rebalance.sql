-- Going down from the largest, the first holding that fits under the cap sets the owner's factor.
WITH ranked AS (
    SELECT owner_id, asset_id, weight, sum(value_eur) OVER portfolio AS total_eur,
           greatest(0.2, 1 / count(*) OVER portfolio) AS cap,
           row_number() OVER (portfolio ORDER BY weight DESC, asset_id) - 1 AS larger,
           sum(weight) OVER (portfolio ORDER BY weight, asset_id DESC) AS rest
    FROM current_holdings
    WHERE value_eur IS NOT NULL
    WINDOW portfolio AS (PARTITION BY owner_id)
), factors AS (
    SELECT owner_id, arg_min((1 - larger * cap) / rest, larger) AS factor
    FROM ranked
    WHERE (1 - larger * cap) / rest * weight <= cap + 1e-14
    GROUP BY owner_id
)
SELECT owner_id, asset_id, weight, least(cap, factor * weight) AS target_weight,
       target_weight * total_eur AS target_eur
FROM ranked
JOIN factors USING (owner_id)

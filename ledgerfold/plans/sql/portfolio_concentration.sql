-- The weights of each owner's largest holdings.
SELECT owner_id, count(*) AS holdings, sum(value_eur) AS total_eur,
       arg_min(asset_id, place) AS top_asset_id, max(weight) AS top_weight,
       sum(weight) FILTER (place <= 5) AS top5_weight,
       1 / sum(weight * weight) AS effective_holdings
FROM (
    SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY value_eur DESC, asset_id) AS place
    FROM current_holdings
    WHERE value_eur IS NOT NULL
)
GROUP BY owner_id

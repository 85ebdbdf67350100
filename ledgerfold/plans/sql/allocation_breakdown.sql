-- Current values summed by each of the four classifications.
WITH labelled AS (
    SELECT owner_id, value_eur, weight,
           unnest(['currency', 'instrument', 'geographical_area', 'industry']) AS dimension,
           coalesce(unnest([currency, instrument, geographical_area, industry]), 'UNKNOWN') AS label
    FROM current_holdings
    LEFT JOIN asset_classes USING (asset_id)
    WHERE value_eur IS NOT NULL
)
SELECT owner_id, dimension, label, count(*) AS holdings, sum(value_eur) AS value_eur,
       sum(weight) AS weight
FROM labelled
GROUP BY ALL

-- The identifiers that several assets share, and the owners who hold two of those assets.
WITH identifiers AS (
    SELECT asset_id, unnest(['asset_name', 'ticker', 'isin']) AS field_name,
           unnest([asset_name, ticker, isin]) AS field_value
    FROM asset_register
), mixed AS (
    SELECT field_name, field_value, owner_id
    FROM identifiers
    JOIN active_assets USING (asset_id)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT field_name, field_value, count(*) AS assets, min(asset_id) AS first_asset_id,
       max(asset_id) AS last_asset_id,
       (SELECT count(*) FROM mixed m
        WHERE m.field_name = i.field_name AND m.field_value = i.field_value) AS affected_owners
FROM identifiers i
WHERE field_value <> ''
GROUP BY field_name, field_value
HAVING count(*) > 1

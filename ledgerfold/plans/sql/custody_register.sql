-- The distinct cleaned places of every holding.
WITH cleaned AS (
    SELECT owner_id, asset_id,
           coalesce(nullif(upper(trim(bank, ' ')), ''), 'UNKNOWN') AS bank,
           coalesce(nullif(upper(trim(account, ' ')), ''), 'UNKNOWN') AS account,
           count(*) AS source_rows
    FROM asset_owner
    WHERE owner_id IS NOT NULL AND asset_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY owner_id, asset_id) AS places FROM cleaned

-- The greatest row of identifiers of every asset.
WITH versions AS (
    SELECT asset_id, asset_name, ticker, fx_pair, isin, count(*) AS copies
    FROM asset_ids
    WHERE asset_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (copies),
       CAST(sum(copies) OVER (PARTITION BY asset_id) AS BIGINT) AS source_rows,
       count(*) OVER (PARTITION BY asset_id) > 1 AS conflicting
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY asset_id
    ORDER BY ticker DESC NULLS LAST, fx_pair DESC NULLS LAST, asset_name DESC NULLS LAST,
             isin DESC NULLS LAST
) = 1

-- The greatest row of cleaned labels of every asset.
WITH versions AS (
    SELECT asset_id,
           nullif(upper(trim(currency, ' ')), '') AS currency,
           nullif(upper(trim(instrument, ' ')), '') AS instrument,
           nullif(upper(trim(geographical_area, ' ')), '') AS geographical_area,
           nullif(upper(trim(industry, ' ')), '') AS industry,
           count(*) AS copies
    FROM asset_info
    WHERE asset_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (copies),
       CAST(sum(copies) OVER (PARTITION BY asset_id) AS BIGINT) AS source_rows,
       count(*) OVER (PARTITION BY asset_id) > 1 AS conflicting
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY asset_id
    ORDER BY currency DESC NULLS LAST, instrument DESC NULLS LAST,
             geographical_area DESC NULLS LAST, industry DESC NULLS LAST
) = 1

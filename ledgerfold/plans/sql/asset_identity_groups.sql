-- The least asset that each asset can reach through shared tickers and ISINs.
WITH RECURSIVE cleaned AS (
    SELECT asset_id, nullif(upper(trim(ticker, ' ')), '') AS ticker,
           nullif(upper(trim(isin, ' ')), '') AS isin
    FROM asset_ids
    WHERE asset_id IS NOT NULL
), links AS (
    SELECT a.asset_id AS origin, b.asset_id AS target FROM cleaned a JOIN cleaned b USING (ticker)
    UNION
    SELECT a.asset_id, b.asset_id FROM cleaned a JOIN cleaned b USING (isin)
), reach AS (
    SELECT asset_id, asset_id AS reached FROM cleaned
    UNION
    SELECT asset_id, target FROM reach JOIN links ON origin = reached
)
SELECT asset_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY asset_id

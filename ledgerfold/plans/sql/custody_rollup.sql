-- Current values shared out among places, with subtotals.
WITH shares AS (
    SELECT owner_id, asset_id, coalesce(bank, 'UNKNOWN') AS kept_at,
           coalesce(account, 'UNKNOWN') AS kept_in, value_eur / coalesce(places, 1) AS share
    FROM current_holdings
    LEFT JOIN custody_register USING (owner_id, asset_id)
    WHERE value_eur IS NOT NULL
)
SELECT CASE WHEN kept_at IS NULL THEN 'all' WHEN kept_in IS NULL THEN 'bank' ELSE 'account' END
           AS grain,
       coalesce(kept_at, '*') AS bank, coalesce(kept_in, '*') AS account,
       count(DISTINCT owner_id) AS owners, count(DISTINCT (owner_id, asset_id)) AS holdings,
       sum(share) AS value_eur
FROM shares
GROUP BY ROLLUP (kept_at, kept_in)
HAVING count(*) > 0

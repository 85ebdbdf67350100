-- The holdings on which the ledger and the ownership register disagree.
WITH traded AS (
    SELECT owner_id, asset_id, count(*) AS entries, sum(quantity) AS balance
    FROM asset_transactions
    GROUP BY ALL
), listed AS (
    SELECT owner_id, asset_id, count(*) AS listings FROM asset_owner GROUP BY ALL
)
SELECT owner_id, asset_id,
       CASE WHEN entries IS NULL THEN 'never_traded'
            WHEN balance < 0 THEN 'short'
            WHEN balance > 0 AND listings IS NULL THEN 'unregistered'
            WHEN coalesce(balance, 0) = 0 AND listings > 0 THEN 'closed_but_registered'
       END AS finding,
       coalesce(entries, 0) AS trades, coalesce(balance, 0) AS net_quantity,
       coalesce(listings, 0) AS registrations
FROM traded
FULL JOIN listed USING (owner_id, asset_id)
WHERE owner_id IS NOT NULL AND asset_id IS NOT NULL AND finding IS NOT NULL

-- Daily values summed by kind of instrument.
SELECT owner_id, report_date,
       round(sum(CASE WHEN instrument = 'SHARE' THEN value_eur END), 2) AS share_eur,
       round(sum(CASE WHEN instrument = 'ETF' THEN value_eur END), 2) AS etf_eur,
       round(sum(CASE WHEN instrument = 'FUND' THEN value_eur END), 2) AS fund_eur,
       round(sum(CASE WHEN instrument = 'BOND' THEN value_eur END), 2) AS bond_eur,
       round(sum(
           CASE WHEN instrument IN ('SHARE', 'ETF', 'FUND', 'BOND') THEN NULL ELSE value_eur END
       ), 2) AS other_eur,
       max(total_eur) AS total_eur
FROM portfolio_valuation
LEFT JOIN asset_classes USING (asset_id)
GROUP BY owner_id, report_date

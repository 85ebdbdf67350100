-- The gaps between the corrected and the standard totals, summed up per owner.
WITH gaps AS (
    SELECT owner_id, report_date, s.total_eur AS standard_eur,
           round((c.total_eur - coalesce(s.total_eur, 0)) * 100) / 100 AS gap
    FROM (SELECT DISTINCT owner_id, report_date, total_eur FROM corrected_valuation) c
    LEFT JOIN portfolio_totals s USING (owner_id, report_date)
)
SELECT owner_id, count(*) AS report_days, count(*) - count(standard_eur) AS missing_days,
       count(*) FILTER (abs(gap) >= 1) AS differing_days,
       first(report_date ORDER BY abs(gap) DESC, report_date) FILTER (abs(gap) >= 1) AS worst_date,
       first(gap ORDER BY abs(gap) DESC, report_date) FILTER (abs(gap) >= 1) AS worst_gap_eur
FROM gaps
GROUP BY owner_id

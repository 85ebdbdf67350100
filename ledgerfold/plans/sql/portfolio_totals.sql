-- The standard total of every owner and report day.
SELECT DISTINCT owner_id, report_date, total_eur FROM portfolio_valuation

-- The null screen of the held tickers.
SELECT s.*, count(*) AS holdings
FROM screened_tickers s
JOIN active_assets a ON a.ticker = s.ticker
GROUP BY ALL

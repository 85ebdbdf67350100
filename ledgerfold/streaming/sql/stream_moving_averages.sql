-- Each ticker's last row of moving averages.
SELECT * FROM moving_averages QUALIFY quote_date = max(quote_date) OVER (PARTITION BY ticker)

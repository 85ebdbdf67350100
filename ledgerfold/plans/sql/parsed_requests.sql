-- Requests with their bounds as dates, and whether each bound is absent or well written.
SELECT *, TRY_CAST(start_date AS DATE) AS start_day, TRY_CAST(end_date AS DATE) AS end_day,
       start_date IS NULL
           OR (length(start_date) = 10 AND CAST(start_day AS VARCHAR) = start_date) AS start_ok,
       end_date IS NULL OR (length(end_date) = 10 AND CAST(end_day AS VARCHAR) = end_date) AS end_ok
FROM report_requests

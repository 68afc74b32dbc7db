-- Counter transactions by UTC day and service type.
WITH ev AS (SELECT DISTINCT * FROM cash_events WHERE channel = 'In-Store')
SELECT CAST(service_at AT TIME ZONE 'UTC' AS DATE) AS service_date, service_type AS transaction_type,
       COUNT(*) AS transaction_count, SUM(amount) AS total_amount
FROM ev
GROUP BY ALL

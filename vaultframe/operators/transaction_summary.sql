-- Counter transactions by service type over all time; copies count once.
WITH ev AS (SELECT DISTINCT * FROM cash_events WHERE channel = 'In-Store')
SELECT service_type AS transaction_type, COUNT(*) AS transaction_count, SUM(amount) AS total_amount
FROM ev
GROUP BY service_type

-- Yearly interest with the rate rounded to a whole percent, active deposits only.
SELECT customer_id, deposit_id, amount, rate, status,
       CASE WHEN status = 'Active' THEN CAST(amount * ROUND(rate, 0) AS DOUBLE) / 100 END AS annual_return
FROM fixed_deposits

-- Yearly interest at the exact rate, active deposits only.
SELECT customer_id, deposit_id, amount, rate, status,
       CASE WHEN status = 'Active' THEN CAST(amount * rate AS DOUBLE) / 100 END AS annual_return
FROM fixed_deposits

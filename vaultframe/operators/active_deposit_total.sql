-- Total of active deposits per customer, 0 when none.
SELECT c.customer_id, COALESCE(SUM(d.amount), 0) AS active_deposit_total
FROM customers c
LEFT JOIN fixed_deposits d ON d.customer_id = c.customer_id AND d.status = 'Active'
GROUP BY c.customer_id

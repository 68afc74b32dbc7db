-- Balances plus deposits, each row counted once.
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       COALESCE(a.s, 0) + COALESCE(d.s, 0) AS total_balance
FROM customers c
LEFT JOIN (SELECT customer_id, SUM(balance) AS s FROM accounts GROUP BY customer_id) a
       ON a.customer_id = c.customer_id
LEFT JOIN (SELECT customer_id, SUM(amount) AS s FROM fixed_deposits GROUP BY customer_id) d
       ON d.customer_id = c.customer_id
ORDER BY total_balance DESC

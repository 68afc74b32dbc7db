-- The overview with each account counted once.
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       SUM(a.balance) AS total_balance, SUM(COALESCE(n.b, 0)) AS beneficiary_count
FROM customers c
JOIN accounts a ON a.customer_id = c.customer_id
LEFT JOIN (SELECT account_id, COUNT(*) AS b FROM beneficiaries GROUP BY account_id) n
       ON n.account_id = a.account_id
GROUP BY c.customer_id, c.first_name, c.last_name

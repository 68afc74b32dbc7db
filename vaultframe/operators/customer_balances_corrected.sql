-- The customer balance report ordered by the numeric total.
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, c.phone,
       COUNT(a.account_id) AS total_accounts,
       '$ ' || CAST(SUM(a.balance) AS VARCHAR) AS balance_label,
       SUM(a.balance) AS total_balance
FROM customers c
LEFT JOIN accounts a ON a.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.email, c.phone
ORDER BY total_balance DESC NULLS LAST

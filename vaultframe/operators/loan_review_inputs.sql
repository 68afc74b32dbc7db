-- Applicant, score, amount and total balance of applications whose customer holds an account.
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.credit_score,
       l.application_id, l.amount, s.total_balance
FROM loan_applications l
JOIN customers c ON c.customer_id = l.customer_id
JOIN (SELECT customer_id, SUM(balance) AS total_balance FROM accounts GROUP BY customer_id) s
  ON s.customer_id = c.customer_id

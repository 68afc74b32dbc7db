-- Applications of existing customers with the review decision and score.
WITH reviews AS ({score_loans})
SELECT l.application_id, l.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       l.amount AS loan_amount, r.decision AS loan_status, r.score
FROM loan_applications l
JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN reviews r ON r.application_id = l.application_id

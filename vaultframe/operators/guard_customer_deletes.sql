-- The delete guard: a loan application, then a live deposit, blocks the delete.
SELECT c.customer_id, reason IS NULL AS allowed, reason
FROM (SELECT customer_id,
             CASE WHEN EXISTS (SELECT 1 FROM loan_applications l WHERE l.customer_id = c.customer_id)
                    THEN 'has_loan_application'
                  WHEN EXISTS (SELECT 1 FROM fixed_deposits d WHERE d.customer_id = c.customer_id
                               AND d.status = 'Active' AND d.matures_on > DATE '2025-04-15')
                    THEN 'has_live_deposit' END AS reason
      FROM customers c) c

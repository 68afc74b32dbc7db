-- Customer deletes after the guard and the foreign keys, with the cards they remove.
WITH r AS (
  SELECT c.customer_id,
         CASE WHEN EXISTS (SELECT 1 FROM loan_applications x WHERE x.customer_id = c.customer_id)
                THEN 'has_loan_application'
              WHEN EXISTS (SELECT 1 FROM fixed_deposits x WHERE x.customer_id = c.customer_id
                           AND x.status = 'Active' AND x.matures_on > DATE '2025-04-15')
                THEN 'has_live_deposit'
              WHEN EXISTS (SELECT 1 FROM accounts x WHERE x.customer_id = c.customer_id) THEN 'has_account'
              WHEN EXISTS (SELECT 1 FROM logins x WHERE x.customer_id = c.customer_id) THEN 'has_login'
              WHEN EXISTS (SELECT 1 FROM fixed_deposits x WHERE x.customer_id = c.customer_id) THEN 'has_deposit'
         END AS reason
  FROM customers c)
SELECT r.customer_id, r.reason IS NULL AS deleted, r.reason,
       CASE WHEN r.reason IS NULL
            THEN (SELECT COUNT(*) FROM credit_cards x WHERE x.customer_id = r.customer_id) ELSE 0 END AS cards_removed
FROM r

-- Cards left after deleting the customers that delete_customers deletes.
WITH d AS ({delete_customers})
SELECT cc.*
FROM credit_cards cc
WHERE cc.customer_id NOT IN (SELECT customer_id FROM d WHERE deleted)

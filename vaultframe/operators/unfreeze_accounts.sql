-- Every frozen account returns to Active.
SELECT account_id, customer_id, account_type, balance,
       CASE WHEN status = 'Account Frozen' THEN 'Active' ELSE status END AS status,
       COALESCE(status = 'Account Frozen', FALSE) AS unfrozen
FROM accounts

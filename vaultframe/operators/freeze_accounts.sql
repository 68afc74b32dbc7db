-- Active business and investment accounts below 1000.00 become frozen.
SELECT account_id, customer_id, account_type, balance,
       CASE WHEN f THEN 'Account Frozen' ELSE status END AS status, f AS frozen
FROM (SELECT *, COALESCE(account_type IN ('Business', 'Investment') AND status = 'Active'
                         AND balance < 1000.00, FALSE) AS f FROM accounts)

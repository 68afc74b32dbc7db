-- Accounts strictly below 1000.00.
SELECT account_id, customer_id, account_type, balance, status
FROM accounts
WHERE balance < 1000.00

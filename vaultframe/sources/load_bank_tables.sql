-- Rows read, loaded and quarantined per table; a row needs its key to load.
SELECT 'branches' AS table_name, COUNT(*) AS rows_read, COUNT(branch_id) AS rows_loaded, COUNT(*) - COUNT(branch_id) AS rows_quarantined FROM branches
UNION ALL
SELECT 'employees' AS table_name, COUNT(*) AS rows_read, COUNT(employee_id) AS rows_loaded, COUNT(*) - COUNT(employee_id) AS rows_quarantined FROM employees
UNION ALL
SELECT 'customers' AS table_name, COUNT(*) AS rows_read, COUNT(customer_id) AS rows_loaded, COUNT(*) - COUNT(customer_id) AS rows_quarantined FROM customers
UNION ALL
SELECT 'accounts' AS table_name, COUNT(*) AS rows_read, COUNT(account_id) AS rows_loaded, COUNT(*) - COUNT(account_id) AS rows_quarantined FROM accounts
UNION ALL
SELECT 'credit_cards' AS table_name, COUNT(*) AS rows_read, COUNT(card_id) AS rows_loaded, COUNT(*) - COUNT(card_id) AS rows_quarantined FROM credit_cards
UNION ALL
SELECT 'loan_applications' AS table_name, COUNT(*) AS rows_read, COUNT(application_id) AS rows_loaded, COUNT(*) - COUNT(application_id) AS rows_quarantined FROM loan_applications
UNION ALL
SELECT 'fixed_deposits' AS table_name, COUNT(*) AS rows_read, COUNT(deposit_id) AS rows_loaded, COUNT(*) - COUNT(deposit_id) AS rows_quarantined FROM fixed_deposits
UNION ALL
SELECT 'beneficiaries' AS table_name, COUNT(*) AS rows_read, COUNT(beneficiary_id) AS rows_loaded, COUNT(*) - COUNT(beneficiary_id) AS rows_quarantined FROM beneficiaries
UNION ALL
SELECT 'tickets' AS table_name, COUNT(*) AS rows_read, COUNT(ticket_id) AS rows_loaded, COUNT(*) - COUNT(ticket_id) AS rows_quarantined FROM tickets
UNION ALL
SELECT 'logins' AS table_name, COUNT(*) AS rows_read, COUNT(login_id) AS rows_loaded, COUNT(*) - COUNT(login_id) AS rows_quarantined FROM logins
UNION ALL
SELECT 'cash_events' AS table_name, COUNT(*) AS rows_read, COUNT(event_id) AS rows_loaded, COUNT(*) - COUNT(event_id) AS rows_quarantined FROM cash_events
UNION ALL
SELECT 'card_payments' AS table_name, COUNT(*) AS rows_read, COUNT(payment_id) AS rows_loaded, COUNT(*) - COUNT(payment_id) AS rows_quarantined FROM card_payments

-- Every breach of a column rule, one row per (table, row key, column, rule).
WITH f(t, k, c, r) AS (
  SELECT 'employees', CAST(employee_id AS VARCHAR), 'salary', 'not_null' FROM employees WHERE salary IS NULL
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'birth_date', 'not_null' FROM customers WHERE birth_date IS NULL
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'ssn', 'not_null' FROM customers WHERE ssn IS NULL
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'credit_score', 'not_null' FROM customers WHERE credit_score IS NULL
  UNION ALL SELECT 'accounts', CAST(account_id AS VARCHAR), 'balance', 'not_null' FROM accounts WHERE balance IS NULL
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'status', 'enum' FROM customers
            WHERE status NOT IN ('Active', 'Suspended', 'Closed')
  UNION ALL SELECT 'accounts', CAST(account_id AS VARCHAR), 'account_type', 'enum' FROM accounts
            WHERE account_type NOT IN ('Savings', 'Checking', 'Business', 'Investment')
  UNION ALL SELECT 'accounts', CAST(account_id AS VARCHAR), 'status', 'enum' FROM accounts
            WHERE status NOT IN ('Active', 'Inactive', 'Closed', 'Account Frozen')
  UNION ALL SELECT 'credit_cards', CAST(card_id AS VARCHAR), 'card_type', 'enum' FROM credit_cards
            WHERE card_type NOT IN ('Visa', 'MasterCard', 'Amex', 'RuPay')
  UNION ALL SELECT 'credit_cards', CAST(card_id AS VARCHAR), 'status', 'enum' FROM credit_cards
            WHERE status NOT IN ('Active', 'Blocked', 'Expired')
  UNION ALL SELECT 'loan_applications', CAST(application_id AS VARCHAR), 'loan_type', 'enum' FROM loan_applications
            WHERE loan_type NOT IN ('Personal', 'Home', 'Auto', 'Education', 'Business')
  UNION ALL SELECT 'fixed_deposits', CAST(deposit_id AS VARCHAR), 'status', 'enum' FROM fixed_deposits
            WHERE status NOT IN ('Active', 'Closed')
  UNION ALL SELECT 'fixed_deposits', CAST(deposit_id AS VARCHAR), 'schedule.status', 'enum' FROM fixed_deposits
            WHERE len(list_filter(schedule, lambda x: x.status NOT IN ('Scheduled', 'Paid'))) > 0
  UNION ALL SELECT 'beneficiaries', CAST(beneficiary_id AS VARCHAR), 'status', 'enum' FROM beneficiaries
            WHERE status NOT IN ('Active', 'Inactive')
  UNION ALL SELECT 'tickets', CAST(ticket_id AS VARCHAR), 'status', 'enum' FROM tickets
            WHERE status NOT IN ('Open', 'In Progress', 'Resolved', 'Closed')
  UNION ALL SELECT 'logins', CAST(login_id AS VARCHAR), 'status', 'enum' FROM logins
            WHERE status NOT IN ('Success', 'Failed')
  UNION ALL SELECT 'cash_events', CAST(event_id AS VARCHAR), 'channel', 'enum' FROM cash_events
            WHERE channel NOT IN ('ATM', 'In-Store')
  UNION ALL SELECT 'cash_events', CAST(event_id AS VARCHAR), 'service_type', 'enum' FROM cash_events
            WHERE service_type NOT IN ('Withdrawal', 'Deposit', 'Balance Inquiry', 'Transfer')
  UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), 'first_name', 'length' FROM employees WHERE length(first_name) > 10
  UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), 'last_name', 'length' FROM employees WHERE length(last_name) > 10
  UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), 'job_title', 'length' FROM employees WHERE length(job_title) > 20
  UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), 'email', 'length' FROM employees WHERE length(email) > 50
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'first_name', 'length' FROM customers WHERE length(first_name) > 100
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'last_name', 'length' FROM customers WHERE length(last_name) > 100
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'email', 'length' FROM customers WHERE length(email) > 100
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'phone', 'length' FROM customers WHERE length(phone) > 20
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'address', 'length' FROM customers WHERE length(address) > 500
  UNION ALL SELECT 'credit_cards', CAST(card_id AS VARCHAR), 'card_number', 'length' FROM credit_cards WHERE length(card_number) > 16
  UNION ALL SELECT 'beneficiaries', CAST(beneficiary_id AS VARCHAR), 'name', 'length' FROM beneficiaries WHERE length(name) > 255
  UNION ALL SELECT 'logins', CAST(login_id AS VARCHAR), 'ip_address', 'length' FROM logins WHERE length(ip_address) > 45
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), 'credit_score', 'range' FROM customers
            WHERE credit_score NOT BETWEEN 300 AND 850
  UNION ALL SELECT 'tickets', CAST(ticket_id AS VARCHAR), 'feedback.rating', 'range' FROM tickets
            WHERE feedback.rating NOT BETWEEN 1 AND 5
  UNION ALL SELECT 'branches', branch_id, 'vaults.amount', 'range' FROM branches
            WHERE len(list_filter(vaults, lambda v: v.amount < 10000.00)) > 0)
SELECT DISTINCT t AS table_name, k AS row_key, c AS column_name, r AS rule FROM f

-- Child values naming no parent row, per foreign key, with the rows carrying them.
SELECT 'employees' AS child_table, 'branch_id' AS child_column, CAST(x.branch_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM employees x WHERE x.branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branches p WHERE lower(p.branch_id) = lower(x.branch_id))
GROUP BY x.branch_id
UNION ALL
SELECT 'customers' AS child_table, 'branch_id' AS child_column, CAST(x.branch_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM customers x WHERE x.branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branches p WHERE lower(p.branch_id) = lower(x.branch_id))
GROUP BY x.branch_id
UNION ALL
SELECT 'cash_events' AS child_table, 'branch_id' AS child_column, CAST(x.branch_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM cash_events x WHERE x.branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branches p WHERE lower(p.branch_id) = lower(x.branch_id))
GROUP BY x.branch_id
UNION ALL
SELECT 'accounts' AS child_table, 'customer_id' AS child_column, CAST(x.customer_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM accounts x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)
GROUP BY x.customer_id
UNION ALL
SELECT 'credit_cards' AS child_table, 'customer_id' AS child_column, CAST(x.customer_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM credit_cards x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)
GROUP BY x.customer_id
UNION ALL
SELECT 'loan_applications' AS child_table, 'customer_id' AS child_column, CAST(x.customer_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM loan_applications x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)
GROUP BY x.customer_id
UNION ALL
SELECT 'fixed_deposits' AS child_table, 'customer_id' AS child_column, CAST(x.customer_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM fixed_deposits x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)
GROUP BY x.customer_id
UNION ALL
SELECT 'logins' AS child_table, 'customer_id' AS child_column, CAST(x.customer_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM logins x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)
GROUP BY x.customer_id
UNION ALL
SELECT 'card_payments' AS child_table, 'customer_id' AS child_column, CAST(x.customer_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM card_payments x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)
GROUP BY x.customer_id
UNION ALL
SELECT 'beneficiaries' AS child_table, 'account_id' AS child_column, CAST(x.account_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM beneficiaries x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = x.account_id)
GROUP BY x.account_id
UNION ALL
SELECT 'tickets' AS child_table, 'account_id' AS child_column, CAST(x.account_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM tickets x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = x.account_id)
GROUP BY x.account_id
UNION ALL
SELECT 'card_payments' AS child_table, 'account_id' AS child_column, CAST(x.account_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM card_payments x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = x.account_id)
GROUP BY x.account_id
UNION ALL
SELECT 'card_payments' AS child_table, 'card_id' AS child_column, CAST(x.card_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM card_payments x WHERE x.card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM credit_cards p WHERE p.card_id = x.card_id)
GROUP BY x.card_id

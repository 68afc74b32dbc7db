-- One new-customer audit row per customer.
SELECT customer_id, first_name, last_name, email, phone, TIMESTAMP '2025-04-15 00:00:00' AS created_at
FROM customers

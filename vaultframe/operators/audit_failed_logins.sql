-- One audit row per distinct failed login.
SELECT DISTINCT login_id, 'Online_Banking_Logins' AS table_name, 'LOGIN_FAIL' AS action_type,
       'Failed login from IP ' || ip_address || ' for Customer ID: ' || CAST(customer_id AS VARCHAR) AS description,
       TIMESTAMP '2025-04-15 00:00:00' AS logged_at
FROM logins
WHERE status = 'Failed'

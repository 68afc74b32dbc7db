-- Failed logins per customer and day, with distinct addresses.
WITH f AS (SELECT DISTINCT * FROM logins WHERE status = 'Failed')
SELECT customer_id, CAST(login_at AS DATE) AS login_date, COUNT(*) AS failed_logins,
       COUNT(DISTINCT ip_address) AS distinct_ips, MIN(login_at) AS first_failed_at, MAX(login_at) AS last_failed_at
FROM f
GROUP BY ALL

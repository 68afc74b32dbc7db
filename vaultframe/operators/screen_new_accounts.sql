-- Account openings refused below the 5000.00 minimum, with the refusal audit values.
SELECT account_id, customer_id, NOT refused AS accepted,
       CASE WHEN refused THEN CAST(ROUND(balance, 0) AS INTEGER) END AS audit_amount,
       CASE WHEN refused THEN 'Initial deposit must be at least $5000 per account.' END AS description
FROM (SELECT *, COALESCE(account_type IN ('Checking', 'Savings') AND balance < 5000.00, FALSE) AS refused
      FROM accounts)

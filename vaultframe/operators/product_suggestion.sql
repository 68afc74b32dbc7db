-- Suggested product from completed years of age on 2025-04-15.
WITH aged AS (
  SELECT customer_id, first_name || ' ' || last_name AS full_name,
         CAST(2025 - year(birth_date)
              - CASE WHEN month(birth_date) > 4 OR (month(birth_date) = 4 AND day(birth_date) > 15)
                     THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM customers)
SELECT customer_id, full_name, age,
       CASE WHEN age < 18 THEN 'Youth Savings/Checkings - Parental Approval Required'
            WHEN age < 26 THEN 'Student Checking and/or High-Yield Savings'
            WHEN age < 60 THEN 'Standard Checking and High-Yield Savings and Fixed Deposits'
            ELSE 'Senior Benefits Account' END AS suggested_account
FROM aged

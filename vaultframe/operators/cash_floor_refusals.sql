-- Withdrawals refused at the vault floor per branch and UTC day.
WITH o AS ({post_all_cash})
SELECT branch_id, CAST(service_at AT TIME ZONE 'UTC' AS DATE) AS service_date,
       COUNT(*) AS refused_withdrawals, SUM(amount) AS refused_amount, MIN(balance_after) AS lowest_balance
FROM o
WHERE outcome = 'below_floor'
GROUP BY ALL

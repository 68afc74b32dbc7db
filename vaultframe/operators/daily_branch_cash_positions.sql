-- End-of-day vault cash per single-vault branch and UTC day.
WITH o AS ({post_all_cash})
SELECT o.branch_id, CAST(o.service_at AT TIME ZONE 'UTC' AS DATE) AS service_date,
       arg_max(o.balance_after, (o.service_at, o.event_id)) AS closing_balance,
       COUNT(*) FILTER (WHERE o.outcome = 'posted') AS posted,
       COUNT(*) FILTER (WHERE o.outcome <> 'posted') AS refused
FROM o
JOIN branches b ON b.branch_id = o.branch_id AND len(b.vaults) = 1
WHERE o.service_at IS NOT NULL
GROUP BY ALL

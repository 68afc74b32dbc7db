-- Opening and closing vault cash per single-vault branch after posting all events.
WITH o AS ({post_all_cash}),
single AS (SELECT branch_id, vaults[1].vault_id AS vault_id, vaults[1].amount AS opening_balance
           FROM branches WHERE len(vaults) = 1),
agg AS (
  SELECT branch_id,
         arg_max(balance_after, (service_at, event_id)) FILTER (WHERE balance_after IS NOT NULL) AS closing,
         COUNT(*) FILTER (WHERE outcome = 'posted' AND service_type = 'Deposit') AS posted_deposits,
         COUNT(*) FILTER (WHERE outcome = 'posted' AND service_type = 'Withdrawal') AS posted_withdrawals,
         COUNT(*) FILTER (WHERE outcome <> 'posted') AS refused
  FROM o WHERE branch_id IS NOT NULL GROUP BY branch_id)
SELECT s.branch_id, s.vault_id, s.opening_balance, COALESCE(a.closing, s.opening_balance) AS closing_balance,
       COALESCE(a.posted_deposits, 0) AS posted_deposits,
       COALESCE(a.posted_withdrawals, 0) AS posted_withdrawals,
       COALESCE(a.refused, 0) AS refused
FROM single s LEFT JOIN agg a ON a.branch_id = s.branch_id

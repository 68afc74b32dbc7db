-- Cash posting per branch in (service_at, event_id) order, folded with a recursive CTE.
WITH RECURSIVE ev AS (SELECT DISTINCT * FROM cash_events /*channel filter*/),
b AS (
  SELECT branch_id, lower(branch_id) AS bkey, len(vaults) AS nv,
         CASE WHEN len(vaults) = 1 THEN vaults[1].amount END AS opening
  FROM branches),
cls AS (
  SELECT ev.event_id, ev.channel, ev.service_type, ev.service_at, ev.amount,
         b.branch_id AS cb, b.opening,
         CASE WHEN b.branch_id IS NULL THEN 'unknown_branch'
              WHEN b.nv <> 1 THEN 'no_single_vault'
              WHEN ev.service_at IS NULL THEN 'missing_time'
              WHEN ev.service_type NOT IN ('Deposit', 'Withdrawal') THEN 'unsupported_service'
              WHEN ev.amount IS NULL OR ev.amount < 0 THEN 'invalid_amount'
              WHEN ev.amount > 9999.99 THEN 'amount_out_of_range' END AS static
  FROM ev LEFT JOIN b ON lower(ev.branch_id) = b.bkey),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY cb ORDER BY service_at, event_id) AS rn
  FROM cls
  WHERE static IS NULL OR static IN ('unsupported_service', 'invalid_amount', 'amount_out_of_range')),
fold(cb, rn, event_id, outcome, bal) AS (
  SELECT cb, rn, event_id,
         CASE WHEN static IS NOT NULL THEN static
              WHEN service_type = 'Withdrawal' AND opening - amount < 10000.00 THEN 'below_floor'
              ELSE 'posted' END,
         CAST(CASE WHEN static IS NOT NULL THEN opening
                   WHEN service_type = 'Deposit' THEN opening + amount
                   WHEN opening - amount < 10000.00 THEN opening
                   ELSE opening - amount END AS DECIMAL(18,2))
  FROM seq WHERE rn = 1
  UNION ALL
  SELECT s.cb, s.rn, s.event_id,
         CASE WHEN s.static IS NOT NULL THEN s.static
              WHEN s.service_type = 'Withdrawal' AND f.bal - s.amount < 10000.00 THEN 'below_floor'
              ELSE 'posted' END,
         CAST(CASE WHEN s.static IS NOT NULL THEN f.bal
                   WHEN s.service_type = 'Deposit' THEN f.bal + s.amount
                   WHEN f.bal - s.amount < 10000.00 THEN f.bal
                   ELSE f.bal - s.amount END AS DECIMAL(18,2))
  FROM fold f JOIN seq s ON s.cb = f.cb AND s.rn = f.rn + 1)
SELECT c.event_id, c.cb AS branch_id, c.channel, c.service_type, c.service_at, c.amount,
       COALESCE(f.outcome, c.static) AS outcome, f.bal AS balance_after
FROM cls c LEFT JOIN fold f ON f.event_id = c.event_id

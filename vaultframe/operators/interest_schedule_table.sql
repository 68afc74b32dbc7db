-- One row per scheduled interest payment.
SELECT s.schedule_id, deposit_id, s.interest, s.due_on, s.status
FROM (SELECT deposit_id, unnest(schedule) AS s FROM fixed_deposits)

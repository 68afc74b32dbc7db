-- Each distinct cash event beside each vault of its branch.
WITH ev AS (SELECT DISTINCT * FROM cash_events),
     v AS (SELECT branch_id, unnest(vaults) AS vault FROM branches)
SELECT ev.event_id, ev.channel, ev.branch_id, ev.service_type, ev.service_at, ev.amount,
       v.branch_id AS holdings_branch_id, v.vault.vault_id AS vault_id, v.vault.amount AS holdings
FROM ev
JOIN v ON lower(ev.branch_id) = lower(v.branch_id)

-- One row per branch vault.
SELECT v.vault_id, branch_id, v.amount FROM (SELECT branch_id, unnest(vaults) AS v FROM branches)

-- Cards owing more than their limit and not already blocked.
SELECT card_id, customer_id,
       'Outstanding Balance (' || CAST(outstanding AS VARCHAR) || ') exceeded Credit Limit ('
         || CAST(credit_limit AS VARCHAR) || ')' AS reason,
       status AS old_status, 'Blocked' AS new_status, TIMESTAMPTZ '2025-04-15 00:00:00+00' AS blocked_at
FROM credit_cards
WHERE outstanding > credit_limit AND status IS NOT NULL AND status <> 'Blocked'

-- One risk row per customer from the product, deposit, ratio, utilisation and loan results.
WITH p AS ({product_suggestion}),
dep AS ({active_deposit_total}),
r AS ({debt_to_liquidity_corrected}),
u AS (SELECT customer_id, MAX(utilization) AS max_utilization,
             COUNT(*) FILTER (WHERE outstanding > credit_limit) AS over_limit_cards
      FROM ({card_utilization}) GROUP BY customer_id),
l AS (SELECT a.customer_id, COUNT(*) FILTER (WHERE s.decision = 'Accepted') AS accepted_loans,
             COUNT(*) FILTER (WHERE s.decision = 'Declined') AS declined_loans
      FROM ({score_loans}) s JOIN loan_applications a ON a.application_id = s.application_id
      GROUP BY a.customer_id)
SELECT p.customer_id, p.suggested_account, dep.active_deposit_total, r.debt_to_liquidity,
       u.max_utilization, COALESCE(u.over_limit_cards, 0) AS over_limit_cards,
       COALESCE(l.accepted_loans, 0) AS accepted_loans, COALESCE(l.declined_loans, 0) AS declined_loans
FROM p
LEFT JOIN dep ON dep.customer_id = p.customer_id
LEFT JOIN r ON r.customer_id = p.customer_id
LEFT JOIN u ON u.customer_id = p.customer_id
LEFT JOIN l ON l.customer_id = p.customer_id

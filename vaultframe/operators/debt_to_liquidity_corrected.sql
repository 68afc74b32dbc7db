-- Debt over liquidity, each card and account once.
SELECT c.customer_id,
       CASE WHEN a.s = 0 THEN NULL ELSE CAST(d.s AS DOUBLE) / CAST(a.s AS DOUBLE) END AS debt_to_liquidity
FROM customers c
JOIN (SELECT customer_id, SUM(outstanding) AS s FROM credit_cards GROUP BY customer_id) d
  ON d.customer_id = c.customer_id
JOIN (SELECT customer_id, SUM(balance) AS s FROM accounts GROUP BY customer_id) a
  ON a.customer_id = c.customer_id

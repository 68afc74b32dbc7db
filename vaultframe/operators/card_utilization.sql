-- Outstanding over limit in percent, rounded half up to cents with integer arithmetic.
WITH c AS (
  SELECT *, CAST(outstanding * 100 AS HUGEINT) AS o, CAST(credit_limit * 100 AS HUGEINT) AS l
  FROM credit_cards),
u AS (
  SELECT *, CASE WHEN l = 0 THEN CAST(0 AS DECIMAL(12,2))
                 ELSE CAST(sign(o) * sign(l) * ((abs(o) * 20000 + abs(l)) // (2 * abs(l))) * 0.01
                           AS DECIMAL(12,2)) END AS utilization
  FROM c)
SELECT card_id, customer_id, card_type, outstanding, credit_limit, utilization,
       CAST(utilization AS VARCHAR) || '%' AS utilization_label
FROM u

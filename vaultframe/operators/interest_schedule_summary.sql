-- Schedule entries and interest per deposit status, entry status and due month.
SELECT deposit_status, s.status AS schedule_status, CAST(date_trunc('month', s.due_on) AS DATE) AS due_month,
       COUNT(*) AS entries, SUM(s.interest) AS total_interest
FROM (SELECT status AS deposit_status, unnest(schedule) AS s FROM fixed_deposits)
GROUP BY ALL

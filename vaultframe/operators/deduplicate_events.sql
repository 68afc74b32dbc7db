-- Rows in, distinct ids out and copies removed for the three event tables.
SELECT 'logins' AS table_name, COUNT(*) AS rows_in, COUNT(DISTINCT login_id) AS rows_out,
       COUNT(*) - COUNT(DISTINCT login_id) AS copies_removed FROM logins
UNION ALL
SELECT 'cash_events', COUNT(*), COUNT(DISTINCT event_id), COUNT(*) - COUNT(DISTINCT event_id) FROM cash_events
UNION ALL
SELECT 'card_payments', COUNT(*), COUNT(DISTINCT payment_id), COUNT(*) - COUNT(DISTINCT payment_id)
FROM card_payments

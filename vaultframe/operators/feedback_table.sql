-- One row per ticket with feedback.
SELECT feedback.feedback_id AS feedback_id, ticket_id, feedback.rating AS rating,
       feedback.comments AS comments, feedback.submitted_at AS submitted_at
FROM tickets WHERE feedback IS NOT NULL

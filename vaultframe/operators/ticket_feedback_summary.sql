-- Tickets and feedback per category, ignoring case and trailing blanks.
SELECT MIN(category) AS category, COUNT(*) AS tickets, COUNT(feedback) AS with_feedback,
       AVG(CASE WHEN feedback.rating BETWEEN 1 AND 5 THEN feedback.rating END) AS average_rating,
       COUNT(*) FILTER (WHERE feedback.rating IS NOT NULL AND feedback.rating NOT BETWEEN 1 AND 5)
         AS out_of_range_ratings
FROM tickets
GROUP BY lower(rtrim(category))

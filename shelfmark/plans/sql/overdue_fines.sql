WITH loans AS (
  SELECT DISTINCT issued_member_id, issued_id, issued_date FROM issued_status
), flags AS (
  SELECT l.*,
         (NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id)
          OR EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id
                     AND r.return_date IS NULL)) AS unreturned,
         date_diff('day', l.issued_date, DATE '2025-01-01') AS age
  FROM loans l
)
SELECT issued_member_id,
       COUNT(*) FILTER (WHERE unreturned AND age > 30) AS num_of_overdue_books,
       CAST(SUM(CASE WHEN unreturned AND age > 30 THEN (age - 30) * 0.50 END) AS DECIMAL(18,2)) AS sum_fine,
       COUNT(*) AS num_of_issued_books
FROM flags
GROUP BY issued_member_id
HAVING COUNT(*) FILTER (WHERE unreturned AND age > 30) > 0

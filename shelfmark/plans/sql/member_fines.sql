WITH loans AS (
  SELECT DISTINCT issued_member_id, issued_id, issued_date FROM issued_status
), flags AS (
  SELECT l.*,
         (NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id)
          OR EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id
                     AND r.return_date IS NULL)) AS unreturned
  FROM loans l
)
SELECT issued_member_id, COUNT(*) AS num_of_overdue_books,
       CAST(SUM((date_diff('day', issued_date, DATE '2025-01-01') - 30) * 0.50) AS DECIMAL(18,2)) AS sum_fine
FROM flags WHERE unreturned
GROUP BY issued_member_id

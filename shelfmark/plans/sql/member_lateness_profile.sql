WITH l AS (SELECT DISTINCT * FROM issued_status),
r AS (SELECT issued_id, min(return_date) AS first_return_date FROM return_status
      WHERE issued_id IS NOT NULL AND return_date IS NOT NULL GROUP BY issued_id),
d AS (SELECT l.issued_member_id, datediff('day', l.issued_date, r.first_return_date) AS days
      FROM l JOIN r USING (issued_id)
      WHERE l.issued_date IS NOT NULL AND l.issued_member_id IS NOT NULL)
SELECT issued_member_id AS member_id, count(*) AS returned_loans,
       count(*) FILTER (WHERE days > 30) AS late_returns,
       (count(*) FILTER (WHERE days > 30))::DOUBLE / count(*) AS late_share,
       avg(days) AS avg_days_kept
FROM d GROUP BY issued_member_id

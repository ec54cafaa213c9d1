WITH back AS (SELECT issued_id, min(return_date) AS back FROM return_status WHERE return_date <= DATE '2025-01-01' GROUP BY issued_id),
     lent AS (SELECT DISTINCT issued_member_id AS member_id, issued_id, issued_date FROM issued_status WHERE issued_date IS NOT NULL),
     owed AS (SELECT member_id, 0.50 * greatest(coalesce(back, DATE '2025-01-01') - issued_date - 30, 0) AS amount FROM lent LEFT JOIN back USING (issued_id)
              UNION ALL SELECT member_id, -amount FROM (SELECT DISTINCT * FROM fine_payments WHERE paid_at < TIMESTAMP '2025-01-02')),
     dates AS (SELECT member_id, reg_date AS day FROM members
               UNION ALL SELECT issued_member_id, issued_date FROM issued_status
               UNION ALL SELECT issued_member_id, return_date FROM issued_status LEFT JOIN return_status USING (issued_id)
               UNION ALL SELECT member_id, received_at::DATE FROM issue_requests
               UNION ALL SELECT member_id, paid_at::DATE FROM fine_payments
               UNION ALL SELECT member_id, changed_at::DATE FROM member_changes)
SELECT member_id, max(day) AS last_active,
       (SELECT count(*) FROM issued_status WHERE issued_member_id = member_id) AS loan_rows
FROM dates
WHERE member_id IN (SELECT member_id FROM members)
  AND member_id NOT IN (SELECT member_id FROM owed WHERE member_id IS NOT NULL GROUP BY member_id HAVING sum(amount) > 0)
GROUP BY member_id
HAVING count(*) = count(*) FILTER (day < DATE '2023-01-01')

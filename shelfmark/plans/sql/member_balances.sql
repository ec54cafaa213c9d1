WITH back AS (SELECT issued_id, min(return_date) AS back FROM return_status WHERE return_date <= DATE '2025-01-01' GROUP BY issued_id),
     lent AS (SELECT DISTINCT issued_member_id AS member_id, issued_id, issued_date FROM issued_status
              WHERE issued_member_id IS NOT NULL AND issued_date IS NOT NULL),
     late AS (SELECT member_id, greatest(coalesce(back, DATE '2025-01-01') - issued_date - 30, 0) AS days FROM lent LEFT JOIN back USING (issued_id)),
     fines AS (SELECT member_id, sum(days) * 0.50 AS fines FROM late WHERE days > 0 GROUP BY member_id),
     paid AS (SELECT member_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM fine_payments WHERE paid_at < TIMESTAMP '2025-01-02') GROUP BY member_id)
SELECT member_id, coalesce(fines, 0)::DECIMAL(18, 2) AS fines, coalesce(paid, 0)::DECIMAL(18, 2) AS paid,
       (coalesce(fines, 0) - coalesce(paid, 0))::DECIMAL(18, 2) AS balance
FROM fines FULL JOIN paid USING (member_id)

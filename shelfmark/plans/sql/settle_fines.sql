WITH back AS (SELECT issued_id, min(return_date) AS back FROM return_status WHERE return_date <= DATE '2025-01-01' GROUP BY issued_id),
     lent AS (SELECT DISTINCT issued_member_id AS member_id, issued_id, issued_date FROM issued_status
              WHERE issued_member_id IS NOT NULL AND issued_date IS NOT NULL),
     fines AS (SELECT member_id, issued_id, issued_date, ((coalesce(back, DATE '2025-01-01') - issued_date - 30) * 0.50)::DECIMAL(18, 2) AS fine
               FROM lent LEFT JOIN back USING (issued_id) WHERE coalesce(back, DATE '2025-01-01') - issued_date > 30),
     before AS (SELECT *, sum(fine) OVER (PARTITION BY member_id ORDER BY issued_date, issued_id) - fine AS earlier FROM fines),
     paid AS (SELECT member_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM fine_payments WHERE paid_at < TIMESTAMP '2025-01-02') GROUP BY member_id),
     settled AS (SELECT *, greatest(least(coalesce(paid, 0) - earlier, fine), 0)::DECIMAL(18, 2) AS settled FROM before LEFT JOIN paid USING (member_id))
SELECT member_id, issued_id, issued_date, fine, settled, (fine - settled)::DECIMAL(18, 2) AS owed FROM settled

SELECT m.member_id, m.member_name, l.last_loan_date
FROM members m JOIN (
  SELECT issued_member_id, MAX(issued_date) AS last_loan_date FROM issued_status
  WHERE issued_date IS NOT NULL GROUP BY issued_member_id) l ON l.issued_member_id = m.member_id
WHERE l.last_loan_date < DATE '2025-01-01' - INTERVAL 365 DAY

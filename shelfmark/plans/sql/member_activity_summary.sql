WITH loans AS (SELECT DISTINCT * FROM issued_status),
per AS (
  SELECT l.issued_member_id AS member_id, COUNT(*) AS loans,
         COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id)) AS open_loans,
         MIN(l.issued_date) AS first_loan_date, MAX(l.issued_date) AS last_loan_date,
         SUM(b.rental) AS total_rent
  FROM loans l LEFT JOIN books b ON b.isbn = l.issued_book_isbn
  GROUP BY l.issued_member_id)
SELECT m.member_id, COALESCE(p.loans, 0) AS loans, COALESCE(p.open_loans, 0) AS open_loans,
       p.first_loan_date, p.last_loan_date, p.total_rent
FROM members m LEFT JOIN per p ON p.member_id = m.member_id

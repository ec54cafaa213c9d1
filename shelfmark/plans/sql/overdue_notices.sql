WITH loans AS (
  SELECT DISTINCT issued_member_id, issued_id, issued_date, issued_book_isbn
  FROM issued_status WHERE issued_date IS NOT NULL
), open AS (
  SELECT l.*, date_diff('day', l.issued_date, DATE '2025-01-01') AS age FROM loans l
  WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id)
     OR EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id AND r.return_date IS NULL)
)
SELECT m.member_id, m.member_name, m.member_address, o.issued_id, b.book_title, o.issued_date,
       CAST(o.age - 30 AS INTEGER) AS days_overdue, CAST((o.age - 30) * 0.50 AS DECIMAL(18,2)) AS fine
FROM open o JOIN members m ON m.member_id = o.issued_member_id
LEFT JOIN books b ON b.isbn = o.issued_book_isbn
WHERE o.age > 30

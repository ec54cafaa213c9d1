WITH loans AS (
  SELECT DISTINCT issued_member_id, issued_id, issued_date, issued_book_isbn
  FROM issued_status WHERE issued_date IS NOT NULL
), open AS (
  SELECT l.* FROM loans l
  WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id)
     OR EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id AND r.return_date IS NULL)
), stages(level, reminder, days) AS (VALUES (0, 'first', 1), (1, 'second', 15), (2, 'final', 30)),
due AS (
  SELECT o.*, s.level, s.reminder, CAST(o.issued_date + INTERVAL (30 + s.days) DAY AS DATE) AS due_date
  FROM open o JOIN stages s
    ON o.issued_date + INTERVAL (30 + s.days) DAY > DATE '2024-12-25'
   AND o.issued_date + INTERVAL (30 + s.days) DAY <= DATE '2025-01-01'
), top AS (SELECT * FROM due QUALIFY row_number() OVER (PARTITION BY issued_member_id, issued_id, issued_date, issued_book_isbn ORDER BY level DESC) = 1)
SELECT m.member_id, m.member_name, m.member_address, t.issued_id, b.book_title, t.issued_date,
       CAST(date_diff('day', t.issued_date, DATE '2025-01-01') - 30 AS INTEGER) AS days_overdue,
       t.reminder, t.due_date
FROM top t JOIN members m ON m.member_id = t.issued_member_id
LEFT JOIN books b ON b.isbn = t.issued_book_isbn

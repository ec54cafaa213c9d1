WITH d AS (
  SELECT m.member_id, m.member_name, b.book_title
  FROM issued_status i
  JOIN books b ON b.isbn = i.issued_book_isbn AND lower(rtrim(b.status)) = 'damaged'
  JOIN members m ON m.member_id = i.issued_member_id
), t AS (
  SELECT member_id, member_name, book_title, COUNT(*) AS times_issued FROM d
  GROUP BY member_id, member_name, book_title
)
SELECT member_id, member_name, book_title, times_issued,
       SUM(times_issued) OVER (PARTITION BY member_id) AS member_total
FROM t QUALIFY SUM(times_issued) OVER (PARTITION BY member_id) > 2

SELECT m.member_id, m.member_name, ist.issued_book_name AS book_title, ist.issued_id,
       ist.issued_date, rs.return_date,
       CAST(date_diff('day', ist.issued_date, COALESCE(rs.return_date, DATE '2025-01-01')) - 60 AS INTEGER) AS days_overdue
FROM issued_status ist
LEFT JOIN return_status rs ON rs.issued_id = ist.issued_id
JOIN members m ON m.member_id = ist.issued_member_id
WHERE date_diff('day', ist.issued_date, COALESCE(rs.return_date, DATE '2025-01-01')) - 60 > 0

WITH loans AS (SELECT DISTINCT * FROM issued_status WHERE issued_member_id IS NOT NULL)
SELECT l.issued_member_id, SUM(b.rental) AS total_rent, COUNT(*) AS loans
FROM loans l LEFT JOIN books b ON b.isbn = l.issued_book_isbn
GROUP BY l.issued_member_id
HAVING SUM(b.rental) IS NOT NULL
ORDER BY total_rent DESC, l.issued_member_id COLLATE "C"
LIMIT 10

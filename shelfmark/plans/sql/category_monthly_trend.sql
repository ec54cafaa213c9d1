WITH loans AS (SELECT DISTINCT * FROM issued_status)
SELECT b.category, date_trunc('month', l.issued_date)::DATE AS month, COUNT(*) AS loans,
       COUNT(DISTINCT l.issued_member_id) AS members
FROM loans l JOIN books b ON b.isbn = l.issued_book_isbn
WHERE l.issued_date IS NOT NULL
GROUP BY 1, 2

WITH loans AS (SELECT DISTINCT * FROM issued_status)
SELECT b.publisher, COUNT(*) AS loans, SUM(b.rental) AS revenue
FROM loans l JOIN books b ON b.isbn = l.issued_book_isbn
GROUP BY b.publisher

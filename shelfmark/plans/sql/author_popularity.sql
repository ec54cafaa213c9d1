WITH loans AS (SELECT DISTINCT * FROM issued_status)
SELECT b.author, COUNT(*) AS loans, COUNT(DISTINCT b.isbn) AS books,
       COUNT(DISTINCT l.issued_member_id) AS members
FROM loans l JOIN books b ON b.isbn = l.issued_book_isbn
GROUP BY b.author

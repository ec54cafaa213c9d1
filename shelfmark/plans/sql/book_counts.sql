SELECT b.isbn, b.book_title, COUNT(*) AS no_issued
FROM issued_status i JOIN books b ON i.issued_book_isbn = b.isbn
GROUP BY b.isbn, b.book_title

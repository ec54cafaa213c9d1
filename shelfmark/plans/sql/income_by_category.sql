SELECT b.category, SUM(b.rental) AS total_rent_by_category
FROM issued_status i JOIN books b ON i.issued_book_isbn = b.isbn
GROUP BY b.category

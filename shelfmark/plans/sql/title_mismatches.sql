SELECT DISTINCT i.issued_id, b.isbn, i.issued_book_name, b.book_title,
       COALESCE(lower(trim(i.issued_book_name)) = lower(trim(b.book_title)), FALSE) AS case_or_space_only
FROM issued_status i JOIN books b ON b.isbn = i.issued_book_isbn
WHERE i.issued_book_name IS DISTINCT FROM b.book_title

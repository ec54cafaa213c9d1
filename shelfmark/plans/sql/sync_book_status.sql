SELECT isbn, book_title, category, rental,
       CASE WHEN isbn IN (SELECT i.issued_book_isbn FROM issued_status i
                          WHERE i.issued_book_isbn IS NOT NULL
                            AND i.issued_id IN (SELECT issued_id FROM return_status WHERE issued_id IS NOT NULL))
            THEN 'yes' ELSE status END AS status,
       author, publisher
FROM books

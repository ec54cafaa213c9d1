SELECT * FROM issued_status WHERE issued_book_isbn = '978-0-000-00001-9'

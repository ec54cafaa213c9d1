WITH b AS (SELECT DISTINCT issued_member_id AS member_id, issued_book_isbn AS isbn
           FROM issued_status
           WHERE issued_member_id IS NOT NULL AND issued_book_isbn IS NOT NULL)
SELECT x.isbn AS isbn_a, y.isbn AS isbn_b, count(*) AS shared_members
FROM b x JOIN b y ON x.member_id = y.member_id AND x.isbn < y.isbn
GROUP BY x.isbn, y.isbn
HAVING count(*) >= 3

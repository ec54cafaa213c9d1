WITH f AS (SELECT line_no, CASE WHEN trim(isbn) = '' OR upper(trim(isbn)) = 'NULL' THEN NULL ELSE trim(isbn) END AS isbn, CASE WHEN trim(book_title) = '' OR upper(trim(book_title)) = 'NULL' THEN NULL ELSE trim(book_title) END AS book_title, CASE WHEN trim(category) = '' OR upper(trim(category)) = 'NULL' THEN NULL ELSE trim(category) END AS category, CASE WHEN trim(status) = '' OR upper(trim(status)) = 'NULL' THEN NULL ELSE trim(status) END AS status, CASE WHEN trim(author) = '' OR upper(trim(author)) = 'NULL' THEN NULL ELSE trim(author) END AS author, CASE WHEN trim(publisher) = '' OR upper(trim(publisher)) = 'NULL' THEN NULL ELSE trim(publisher) END AS publisher, CASE WHEN trim(rental_price) = '' OR upper(trim(rental_price)) = 'NULL' THEN NULL ELSE trim(rental_price) END AS rental_text FROM (SELECT DISTINCT * FROM book_feed)),
j AS (SELECT *, CASE WHEN isbn IS NULL THEN 'no_isbn' WHEN rental_text IS NOT NULL AND NOT regexp_full_match(rental_text, '[0-9]+(\.[0-9]{1,2})?') THEN 'bad_price' WHEN length(rtrim(isbn)) > 20 OR length(rtrim(book_title)) > 75 OR length(rtrim(category)) > 20 OR length(rtrim(status)) > 15 OR length(rtrim(author)) > 35 OR length(rtrim(publisher)) > 55 THEN 'too_long' END AS reason FROM f),
w AS (SELECT * FROM j WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY line_no DESC) = 1)
SELECT isbn, book_title, category, CAST(rental_text AS DOUBLE) AS rental, status, author, publisher FROM w
UNION ALL
SELECT * FROM books WHERE isbn NOT IN (SELECT isbn FROM w)

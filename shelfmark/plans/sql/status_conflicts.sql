WITH open AS (
  SELECT issued_book_isbn AS isbn, COUNT(DISTINCT issued_id) AS n FROM issued_status i
  WHERE NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = i.issued_id)
  GROUP BY 1),
j AS (SELECT b.isbn, b.status, COALESCE(o.n, 0) AS open_loans, lower(rtrim(b.status)) AS s
      FROM books b LEFT JOIN open o ON o.isbn = b.isbn)
SELECT isbn, status, open_loans,
       CASE WHEN s = 'yes' AND open_loans > 0 THEN 'available_but_lent'
            WHEN s = 'no' AND open_loans = 0 THEN 'lent_but_free' END AS conflict
FROM j
WHERE (s = 'yes' AND open_loans > 0) OR (s = 'no' AND open_loans = 0)

WITH back AS (SELECT issued_id, min(return_date) AS back FROM return_status GROUP BY issued_id),
     lent AS (SELECT DISTINCT * FROM issued_status WHERE issued_book_isbn IS NOT NULL AND issued_date IS NOT NULL),
     spans AS (SELECT issued_book_isbn AS isbn, issued_date AS first, coalesce(back, DATE '9999-01-01') AS back
               FROM lent LEFT JOIN back USING (issued_id)),
     days AS (SELECT DISTINCT isbn, first AS day FROM spans),
     counted AS (SELECT d.isbn, d.day, count(*) AS loans_out
                 FROM days d JOIN spans s ON s.isbn = d.isbn AND s.first <= d.day AND d.day < s.back GROUP BY ALL),
     peaks AS (SELECT isbn, max(loans_out) AS peak_loans, arg_min(day, (-loans_out, day)) AS peak_date FROM counted GROUP BY isbn),
     stock AS (SELECT isbn, count(*) AS copies FROM copies
               WHERE coalesce(lower(rtrim(status)) NOT IN ('damaged', 'lost'), true) GROUP BY isbn)
SELECT isbn, peak_loans, peak_date, coalesce(copies, 0) AS copies, peak_loans - coalesce(copies, 0) AS shortfall
FROM peaks LEFT JOIN stock USING (isbn) WHERE peak_loans > coalesce(copies, 0)

WITH loans AS (SELECT DISTINCT * FROM issued_status WHERE issued_date IS NOT NULL),
first AS (SELECT issued_id, MIN(return_date) AS d FROM return_status
          WHERE return_date IS NOT NULL GROUP BY issued_id),
days AS (SELECT l.issued_book_isbn, date_diff('day', l.issued_date, f.d) AS days
         FROM loans l JOIN first f ON f.issued_id = l.issued_id)
SELECT b.category, COUNT(*) AS returned_loans, AVG(days) AS avg_days,
       CAST(MIN(days) AS INTEGER) AS min_days, CAST(MAX(days) AS INTEGER) AS max_days
FROM days JOIN books b ON b.isbn = days.issued_book_isbn
GROUP BY b.category

WITH loans AS (SELECT issued_id, count(*) AS loan_rows FROM issued_status GROUP BY issued_id
               HAVING count(*) = count(*) FILTER (issued_date < DATE '2023-01-01')),
     backs AS (SELECT issued_id, count(*) AS return_rows, year(max(return_date))::INT AS archive_year FROM return_status GROUP BY issued_id
               HAVING count(*) = count(*) FILTER (return_date < DATE '2023-01-01'))
SELECT archive_year, sum(loan_rows)::BIGINT AS loan_rows, sum(return_rows)::BIGINT AS return_rows
FROM loans JOIN backs USING (issued_id) GROUP BY archive_year

WITH loans AS (SELECT DISTINCT * FROM issued_status WHERE issued_date IS NOT NULL),
first AS (SELECT issued_id, MIN(return_date) AS d FROM return_status
          WHERE return_date IS NOT NULL GROUP BY issued_id),
days AS (SELECT l.issued_emp_id, date_diff('day', l.issued_date, f.d) AS days
         FROM loans l JOIN first f ON f.issued_id = l.issued_id)
SELECT e.branch_id, COUNT(*) AS returned_loans, COUNT(*) FILTER (WHERE days > 30) AS late_loans,
       (COUNT(*) FILTER (WHERE days > 30))::DOUBLE / COUNT(*) AS late_rate
FROM days JOIN employees e ON e.emp_id = days.issued_emp_id
WHERE e.branch_id IS NOT NULL
GROUP BY e.branch_id

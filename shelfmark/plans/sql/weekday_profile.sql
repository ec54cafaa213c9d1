WITH loans AS (SELECT DISTINCT * FROM issued_status)
SELECT e.branch_id, CAST(isodow(l.issued_date) AS INTEGER) AS weekday, COUNT(*) AS loans
FROM loans l JOIN employees e ON e.emp_id = l.issued_emp_id
WHERE e.branch_id IS NOT NULL AND l.issued_date IS NOT NULL
GROUP BY 1, 2

WITH loans AS (SELECT DISTINCT * FROM issued_status)
SELECT issued_emp_id, date_trunc('month', issued_date)::DATE AS month, COUNT(*) AS loans
FROM loans WHERE issued_emp_id IS NOT NULL AND issued_date IS NOT NULL
GROUP BY 1, 2

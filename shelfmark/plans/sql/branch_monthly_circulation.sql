WITH loans AS (SELECT DISTINCT * FROM issued_status)
SELECT e.branch_id, date_trunc('month', l.issued_date)::DATE AS month, COUNT(*) AS loans,
       COUNT(DISTINCT l.issued_member_id) AS members, SUM(b.rental) AS revenue
FROM loans l JOIN employees e ON e.emp_id = l.issued_emp_id
LEFT JOIN books b ON b.isbn = l.issued_book_isbn
WHERE e.branch_id IS NOT NULL AND l.issued_date IS NOT NULL
GROUP BY 1, 2

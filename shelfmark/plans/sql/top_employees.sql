SELECT ist.issued_emp_id, e.emp_name, COUNT(*) AS total_book_issued, e.branch_id
FROM issued_status ist JOIN employees e ON e.emp_id = ist.issued_emp_id
GROUP BY ist.issued_emp_id, e.emp_name, e.branch_id
ORDER BY total_book_issued DESC, ist.issued_emp_id
LIMIT 3

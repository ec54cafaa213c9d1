WITH loans AS (SELECT DISTINCT * FROM issued_status)
SELECT e.branch_id, COUNT(*) AS open_loans, COUNT(DISTINCT l.issued_member_id) AS open_members,
       SUM(b.rental) AS rental_value
FROM loans l JOIN employees e ON e.emp_id = l.issued_emp_id
LEFT JOIN books b ON b.isbn = l.issued_book_isbn
WHERE e.branch_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM return_status r WHERE r.issued_id = l.issued_id)
GROUP BY e.branch_id

SELECT b.branch_id, b.manager_id,
       COUNT(ist.issued_id) AS num_of_issued_books,
       COUNT(rs.return_id) AS num_of_returned_books,
       SUM(bk.rental) AS revenue
FROM issued_status ist
JOIN employees e ON e.emp_id = ist.issued_emp_id
JOIN branch b ON e.branch_id = b.branch_id
LEFT JOIN return_status rs ON rs.issued_id = ist.issued_id
JOIN books bk ON ist.issued_book_isbn = bk.isbn
GROUP BY b.branch_id, b.manager_id

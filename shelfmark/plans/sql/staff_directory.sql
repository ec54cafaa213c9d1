SELECT e1.emp_id, e1.emp_name, e1.position AS emp_position, e2.emp_name AS manager_name,
       b.branch_address, b.contact_no
FROM employees e1
JOIN branch b ON e1.branch_id = b.branch_id
JOIN employees e2 ON e2.emp_id = b.manager_id

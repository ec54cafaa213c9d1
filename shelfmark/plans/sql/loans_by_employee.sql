SELECT * FROM issued_status WHERE issued_emp_id = 'E0000001'

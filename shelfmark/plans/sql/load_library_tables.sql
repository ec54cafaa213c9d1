WITH branch_flagged AS (SELECT d.*, CASE WHEN d.branch_id IS NULL THEN 'null_key' WHEN d.branch_id IN (SELECT branch_id FROM (SELECT DISTINCT * FROM branch) GROUP BY branch_id HAVING COUNT(*) > 1) THEN 'duplicate_key' WHEN length(rtrim(d.branch_id)) > 25 OR length(rtrim(d.manager_id)) > 10 OR length(rtrim(d.branch_address)) > 55 OR length(rtrim(d.contact_no)) > 20 THEN 'too_long' END AS reason FROM (SELECT DISTINCT * FROM branch) d),
branch_ok AS (SELECT * FROM branch_flagged WHERE reason IS NULL),
employees_flagged AS (SELECT d.*, CASE WHEN d.emp_id IS NULL THEN 'null_key' WHEN d.emp_id IN (SELECT emp_id FROM (SELECT DISTINCT * FROM employees) GROUP BY emp_id HAVING COUNT(*) > 1) THEN 'duplicate_key' WHEN length(rtrim(d.emp_id)) > 10 OR length(rtrim(d.emp_name)) > 25 OR length(rtrim(d.position)) > 15 OR length(rtrim(d.branch_id)) > 25 THEN 'too_long' WHEN (d.branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branch_ok p WHERE p.branch_id = d.branch_id)) THEN 'orphan' END AS reason FROM (SELECT DISTINCT * FROM employees) d),
employees_ok AS (SELECT * FROM employees_flagged WHERE reason IS NULL),
members_flagged AS (SELECT d.*, CASE WHEN d.member_id IS NULL THEN 'null_key' WHEN d.member_id IN (SELECT member_id FROM (SELECT DISTINCT * FROM members) GROUP BY member_id HAVING COUNT(*) > 1) THEN 'duplicate_key' WHEN length(rtrim(d.member_id)) > 10 OR length(rtrim(d.member_name)) > 25 OR length(rtrim(d.member_address)) > 75 THEN 'too_long' END AS reason FROM (SELECT DISTINCT * FROM members) d),
members_ok AS (SELECT * FROM members_flagged WHERE reason IS NULL),
books_flagged AS (SELECT d.*, CASE WHEN d.isbn IS NULL THEN 'null_key' WHEN d.isbn IN (SELECT isbn FROM (SELECT DISTINCT * FROM books) GROUP BY isbn HAVING COUNT(*) > 1) THEN 'duplicate_key' WHEN length(rtrim(d.isbn)) > 20 OR length(rtrim(d.book_title)) > 75 OR length(rtrim(d.category)) > 20 OR length(rtrim(d.status)) > 15 OR length(rtrim(d.author)) > 35 OR length(rtrim(d.publisher)) > 55 THEN 'too_long' END AS reason FROM (SELECT DISTINCT * FROM books) d),
books_ok AS (SELECT * FROM books_flagged WHERE reason IS NULL),
issued_status_flagged AS (SELECT d.*, CASE WHEN d.issued_id IS NULL THEN 'null_key' WHEN d.issued_id IN (SELECT issued_id FROM (SELECT DISTINCT * FROM issued_status) GROUP BY issued_id HAVING COUNT(*) > 1) THEN 'duplicate_key' WHEN length(rtrim(d.issued_id)) > 10 OR length(rtrim(d.issued_member_id)) > 10 OR length(rtrim(d.issued_book_name)) > 75 OR length(rtrim(d.issued_book_isbn)) > 20 OR length(rtrim(d.issued_emp_id)) > 10 THEN 'too_long' WHEN (d.issued_member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members_ok p WHERE p.member_id = d.issued_member_id)) OR (d.issued_book_isbn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books_ok p WHERE p.isbn = d.issued_book_isbn)) OR (d.issued_emp_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees_ok p WHERE p.emp_id = d.issued_emp_id)) THEN 'orphan' END AS reason FROM (SELECT DISTINCT * FROM issued_status) d),
issued_status_ok AS (SELECT * FROM issued_status_flagged WHERE reason IS NULL),
return_status_flagged AS (SELECT d.*, CASE WHEN d.return_id IS NULL THEN 'null_key' WHEN d.return_id IN (SELECT return_id FROM (SELECT DISTINCT * FROM return_status) GROUP BY return_id HAVING COUNT(*) > 1) THEN 'duplicate_key' WHEN length(rtrim(d.return_id)) > 10 OR length(rtrim(d.issued_id)) > 10 OR length(rtrim(d.return_book_name)) > 75 OR length(rtrim(d.return_book_isbn)) > 20 THEN 'too_long' WHEN (d.issued_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issued_status_ok p WHERE p.issued_id = d.issued_id)) THEN 'orphan' END AS reason FROM (SELECT DISTINCT * FROM return_status) d),
return_status_ok AS (SELECT * FROM return_status_flagged WHERE reason IS NULL)
SELECT 'branch' AS table_name, (SELECT COUNT(*) FROM branch) AS rows_read, COUNT(*) FILTER (WHERE reason IS NULL) AS rows_accepted, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM branch_flagged
UNION ALL
SELECT 'employees' AS table_name, (SELECT COUNT(*) FROM employees) AS rows_read, COUNT(*) FILTER (WHERE reason IS NULL) AS rows_accepted, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM employees_flagged
UNION ALL
SELECT 'members' AS table_name, (SELECT COUNT(*) FROM members) AS rows_read, COUNT(*) FILTER (WHERE reason IS NULL) AS rows_accepted, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM members_flagged
UNION ALL
SELECT 'books' AS table_name, (SELECT COUNT(*) FROM books) AS rows_read, COUNT(*) FILTER (WHERE reason IS NULL) AS rows_accepted, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM books_flagged
UNION ALL
SELECT 'issued_status' AS table_name, (SELECT COUNT(*) FROM issued_status) AS rows_read, COUNT(*) FILTER (WHERE reason IS NULL) AS rows_accepted, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM issued_status_flagged
UNION ALL
SELECT 'return_status' AS table_name, (SELECT COUNT(*) FROM return_status) AS rows_read, COUNT(*) FILTER (WHERE reason IS NULL) AS rows_accepted, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM return_status_flagged

SELECT DISTINCT * FROM (
  SELECT 'branch' AS table_name, CAST(NULL AS VARCHAR) AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS column_name FROM branch WHERE branch_id IS NULL
  UNION ALL SELECT 'branch', branch_id, 'duplicate_key', NULL FROM (SELECT DISTINCT * FROM branch) WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'branch', branch_id, 'too_long', 'branch_id' FROM branch WHERE length(rtrim(branch_id)) > 25
  UNION ALL SELECT 'branch', branch_id, 'too_long', 'manager_id' FROM branch WHERE length(rtrim(manager_id)) > 10
  UNION ALL SELECT 'branch', branch_id, 'too_long', 'branch_address' FROM branch WHERE length(rtrim(branch_address)) > 55
  UNION ALL SELECT 'branch', branch_id, 'too_long', 'contact_no' FROM branch WHERE length(rtrim(contact_no)) > 20
  UNION ALL SELECT 'employees' AS table_name, CAST(NULL AS VARCHAR) AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS column_name FROM employees WHERE emp_id IS NULL
  UNION ALL SELECT 'employees', emp_id, 'duplicate_key', NULL FROM (SELECT DISTINCT * FROM employees) WHERE emp_id IS NOT NULL GROUP BY emp_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'employees', emp_id, 'too_long', 'emp_id' FROM employees WHERE length(rtrim(emp_id)) > 10
  UNION ALL SELECT 'employees', emp_id, 'too_long', 'emp_name' FROM employees WHERE length(rtrim(emp_name)) > 25
  UNION ALL SELECT 'employees', emp_id, 'too_long', 'position' FROM employees WHERE length(rtrim(position)) > 15
  UNION ALL SELECT 'employees', emp_id, 'too_long', 'branch_id' FROM employees WHERE length(rtrim(branch_id)) > 25
  UNION ALL SELECT 'members' AS table_name, CAST(NULL AS VARCHAR) AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS column_name FROM members WHERE member_id IS NULL
  UNION ALL SELECT 'members', member_id, 'duplicate_key', NULL FROM (SELECT DISTINCT * FROM members) WHERE member_id IS NOT NULL GROUP BY member_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'members', member_id, 'too_long', 'member_id' FROM members WHERE length(rtrim(member_id)) > 10
  UNION ALL SELECT 'members', member_id, 'too_long', 'member_name' FROM members WHERE length(rtrim(member_name)) > 25
  UNION ALL SELECT 'members', member_id, 'too_long', 'member_address' FROM members WHERE length(rtrim(member_address)) > 75
  UNION ALL SELECT 'books' AS table_name, CAST(NULL AS VARCHAR) AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS column_name FROM books WHERE isbn IS NULL
  UNION ALL SELECT 'books', isbn, 'duplicate_key', NULL FROM (SELECT DISTINCT * FROM books) WHERE isbn IS NOT NULL GROUP BY isbn HAVING COUNT(*) > 1
  UNION ALL SELECT 'books', isbn, 'too_long', 'isbn' FROM books WHERE length(rtrim(isbn)) > 20
  UNION ALL SELECT 'books', isbn, 'too_long', 'book_title' FROM books WHERE length(rtrim(book_title)) > 75
  UNION ALL SELECT 'books', isbn, 'too_long', 'category' FROM books WHERE length(rtrim(category)) > 20
  UNION ALL SELECT 'books', isbn, 'too_long', 'status' FROM books WHERE length(rtrim(status)) > 15
  UNION ALL SELECT 'books', isbn, 'too_long', 'author' FROM books WHERE length(rtrim(author)) > 35
  UNION ALL SELECT 'books', isbn, 'too_long', 'publisher' FROM books WHERE length(rtrim(publisher)) > 55
  UNION ALL SELECT 'issued_status' AS table_name, CAST(NULL AS VARCHAR) AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS column_name FROM issued_status WHERE issued_id IS NULL
  UNION ALL SELECT 'issued_status', issued_id, 'duplicate_key', NULL FROM (SELECT DISTINCT * FROM issued_status) WHERE issued_id IS NOT NULL GROUP BY issued_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'issued_status', issued_id, 'too_long', 'issued_id' FROM issued_status WHERE length(rtrim(issued_id)) > 10
  UNION ALL SELECT 'issued_status', issued_id, 'too_long', 'issued_member_id' FROM issued_status WHERE length(rtrim(issued_member_id)) > 10
  UNION ALL SELECT 'issued_status', issued_id, 'too_long', 'issued_book_name' FROM issued_status WHERE length(rtrim(issued_book_name)) > 75
  UNION ALL SELECT 'issued_status', issued_id, 'too_long', 'issued_book_isbn' FROM issued_status WHERE length(rtrim(issued_book_isbn)) > 20
  UNION ALL SELECT 'issued_status', issued_id, 'too_long', 'issued_emp_id' FROM issued_status WHERE length(rtrim(issued_emp_id)) > 10
  UNION ALL SELECT 'return_status' AS table_name, CAST(NULL AS VARCHAR) AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS column_name FROM return_status WHERE return_id IS NULL
  UNION ALL SELECT 'return_status', return_id, 'duplicate_key', NULL FROM (SELECT DISTINCT * FROM return_status) WHERE return_id IS NOT NULL GROUP BY return_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'return_status', return_id, 'too_long', 'return_id' FROM return_status WHERE length(rtrim(return_id)) > 10
  UNION ALL SELECT 'return_status', return_id, 'too_long', 'issued_id' FROM return_status WHERE length(rtrim(issued_id)) > 10
  UNION ALL SELECT 'return_status', return_id, 'too_long', 'return_book_name' FROM return_status WHERE length(rtrim(return_book_name)) > 75
  UNION ALL SELECT 'return_status', return_id, 'too_long', 'return_book_isbn' FROM return_status WHERE length(rtrim(return_book_isbn)) > 20
  UNION ALL SELECT 'employees', c.emp_id, 'orphan', 'branch_id' FROM employees c WHERE c.branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branch p WHERE p.branch_id = c.branch_id)
  UNION ALL SELECT 'issued_status', c.issued_id, 'orphan', 'issued_member_id' FROM issued_status c WHERE c.issued_member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members p WHERE p.member_id = c.issued_member_id)
  UNION ALL SELECT 'issued_status', c.issued_id, 'orphan', 'issued_book_isbn' FROM issued_status c WHERE c.issued_book_isbn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM books p WHERE p.isbn = c.issued_book_isbn)
  UNION ALL SELECT 'issued_status', c.issued_id, 'orphan', 'issued_emp_id' FROM issued_status c WHERE c.issued_emp_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.emp_id = c.issued_emp_id)
  UNION ALL SELECT 'return_status', c.return_id, 'orphan', 'issued_id' FROM return_status c WHERE c.issued_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM issued_status p WHERE p.issued_id = c.issued_id)
  UNION ALL SELECT 'branch', c.branch_id, 'orphan', 'manager_id' FROM branch c WHERE c.manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.emp_id = c.manager_id)
)

WITH RECURSIVE nxt AS (
  SELECT e.emp_id, m.emp_id AS next_id
  FROM employees e
  LEFT JOIN branch b ON b.branch_id = e.branch_id
  LEFT JOIN employees m ON m.emp_id = b.manager_id
),
walk(emp_id, cur, depth, seen) AS (
  SELECT emp_id, emp_id, 0, [emp_id] FROM nxt
  UNION ALL
  SELECT w.emp_id, n.next_id, w.depth + 1, list_append(w.seen, n.next_id)
  FROM walk w JOIN nxt n ON n.emp_id = w.cur
  WHERE n.next_id IS NOT NULL AND NOT list_contains(w.seen, n.next_id)
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY depth DESC) = 1)
SELECT l.emp_id, l.cur AS top_manager_id, CAST(l.depth AS INTEGER) AS depth,
       coalesce(list_contains(l.seen, n.next_id), false) AS ends_in_cycle
FROM last l JOIN nxt n ON n.emp_id = l.cur

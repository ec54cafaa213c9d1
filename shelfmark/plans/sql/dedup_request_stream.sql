SELECT * FROM issue_requests r
WHERE NOT EXISTS (
  SELECT 1 FROM issue_requests e
  WHERE e.seq < r.seq
    AND e.issued_id IS NOT DISTINCT FROM r.issued_id AND e.member_id IS NOT DISTINCT FROM r.member_id
    AND e.isbn IS NOT DISTINCT FROM r.isbn AND e.emp_id IS NOT DISTINCT FROM r.emp_id)

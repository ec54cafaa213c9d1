SELECT issued_member_id, COUNT(*) AS issued_times
FROM issued_status GROUP BY issued_member_id HAVING COUNT(*) > 1

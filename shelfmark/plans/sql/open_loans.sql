SELECT ist.* FROM issued_status ist
LEFT JOIN return_status rs ON rs.issued_id = ist.issued_id
WHERE rs.return_id IS NULL AND NOT EXISTS (
  SELECT 1 FROM return_status r2 WHERE r2.issued_id = ist.issued_id)

SELECT ist.*, rs.return_id, rs.return_date
FROM issued_status ist LEFT JOIN return_status rs ON rs.issued_id = ist.issued_id
WHERE ist.issued_member_id = 'C000000001'

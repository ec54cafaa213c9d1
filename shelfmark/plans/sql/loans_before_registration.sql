SELECT DISTINCT i.issued_id, i.issued_member_id, i.issued_date, m.reg_date
FROM issued_status i JOIN members m ON m.member_id = i.issued_member_id
WHERE i.issued_date < m.reg_date

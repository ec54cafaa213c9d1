SELECT * FROM members
WHERE member_id IN (SELECT issued_member_id FROM issued_status
                    WHERE issued_date >= DATE '2025-01-01' - INTERVAL 2 MONTH)

SELECT * FROM members
WHERE member_id IN (SELECT issued_member_id FROM issued_status
                    WHERE date_diff('month', issued_date, DATE '2025-01-01') < 2)

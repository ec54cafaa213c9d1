SELECT * FROM issued_status
WHERE NOT (issued_id IN ('IS00000121', 'IS00000122')
           AND issued_id NOT IN (SELECT issued_id FROM return_status WHERE issued_id IS NOT NULL))

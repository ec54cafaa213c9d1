WITH m(old_id, new_id) AS (VALUES ('RS00000001', 'RX00000001'), ('RS00000002', 'RS00000003')),
ok AS (SELECT * FROM m
       WHERE new_id NOT IN (SELECT return_id FROM return_status WHERE return_id IS NOT NULL)
         AND new_id IN (SELECT new_id FROM m GROUP BY new_id HAVING COUNT(*) = 1))
SELECT COALESCE(ok.new_id, r.return_id) AS return_id, r.issued_id, r.return_book_name, r.return_date,
       r.return_book_isbn
FROM return_status r LEFT JOIN ok ON ok.old_id = r.return_id

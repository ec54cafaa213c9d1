SELECT r.return_id, r.issued_id,
       (r.issued_id IS NULL OR EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_id = r.issued_id)) AS accepted,
       CASE WHEN r.issued_id IS NULL OR EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_id = r.issued_id)
            THEN 'ok' ELSE 'orphan' END AS reason
FROM (SELECT DISTINCT * FROM return_status) r

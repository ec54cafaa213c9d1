WITH c AS (SELECT DISTINCT * FROM member_changes),
n AS (SELECT change_id, member_id, lower(trim(op)) AS op, member_name, member_address, reg_date, changed_at
      FROM c WHERE lower(trim(op)) IN ('upsert', 'delete')),
e AS (SELECT * FROM n WHERE NOT (op = 'delete' AND member_id IN (
        SELECT issued_member_id FROM issued_status WHERE issued_member_id IS NOT NULL))),
last AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT * FROM members WHERE member_id NOT IN (SELECT member_id FROM last)
UNION ALL
SELECT member_id, member_name, member_address, reg_date FROM last WHERE op = 'upsert'

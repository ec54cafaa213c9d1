WITH log AS (SELECT DISTINCT * REPLACE (lower(trim(op)) AS op) FROM member_changes WHERE lower(trim(op)) IN ('upsert', 'delete')),
     kept AS (SELECT * FROM log WHERE op = 'upsert'
              OR NOT EXISTS (SELECT 1 FROM issued_status WHERE issued_member_id = log.member_id)),
     events AS (SELECT member_id, 'upsert' AS op, member_name, member_address, reg_date, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id FROM members
                UNION ALL SELECT member_id, op, member_name, member_address, reg_date, changed_at, change_id FROM kept),
     ended AS (SELECT *, lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at NULLS FIRST, change_id) AS valid_to FROM events)
SELECT member_id, row_number() OVER (PARTITION BY member_id ORDER BY changed_at NULLS FIRST, change_id)::INT AS version,
       member_name, member_address, reg_date, changed_at AS valid_from, valid_to
FROM ended WHERE op = 'upsert'

SELECT member_id, member_name,
       CASE WHEN member_id = 'C000000103' THEN '125 Oak St' ELSE member_address END AS member_address,
       reg_date
FROM members

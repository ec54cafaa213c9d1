SELECT date_trunc('month', reg_date)::DATE AS month, COUNT(*) AS new_members
FROM members WHERE reg_date IS NOT NULL GROUP BY 1

SELECT branch_id, position, COUNT(*) AS headcount, SUM(salary) AS total_salary,
       AVG(salary) AS avg_salary
FROM employees GROUP BY branch_id, position

SELECT issued_id, COUNT(DISTINCT return_id) AS returns,
       MIN(return_date) AS first_return_date, MAX(return_date) AS last_return_date
FROM return_status WHERE issued_id IS NOT NULL
GROUP BY issued_id HAVING COUNT(DISTINCT return_id) >= 2

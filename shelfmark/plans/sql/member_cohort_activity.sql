WITH m AS (SELECT member_id, reg_date, date_trunc('month', reg_date)::DATE AS cohort_month
           FROM members WHERE reg_date IS NOT NULL),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM m GROUP BY 1),
act AS (
  SELECT m.cohort_month,
         CAST(12 * (year(i.issued_date) - year(m.reg_date)) + month(i.issued_date) - month(m.reg_date) AS INTEGER) AS months_since,
         m.member_id
  FROM issued_status i JOIN m ON m.member_id = i.issued_member_id
  WHERE i.issued_date IS NOT NULL)
SELECT a.cohort_month, a.months_since, s.cohort_size, COUNT(DISTINCT a.member_id) AS active_members
FROM act a JOIN sizes s ON s.cohort_month = a.cohort_month
WHERE a.months_since >= 0
GROUP BY 1, 2, 3

SELECT * FROM members WHERE reg_date >= DATE '2025-01-01' - INTERVAL 180 DAY

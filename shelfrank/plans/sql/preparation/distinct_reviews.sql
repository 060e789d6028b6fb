SELECT min(row_no) AS row_no, * EXCLUDE (row_no), count(*) AS copies
FROM reviews
GROUP BY ALL

SELECT min(file_month) AS file_month, * EXCLUDE (file_month) FROM trips GROUP BY ALL

SELECT site_id, DATE '2025-05-12' AS start_date, max(date) AS end_date FROM {{dumped_logs}} GROUP BY site_id

SELECT site_id, date, mine_id, avg(quality_grade) AS average_quality_grade FROM production_logs GROUP BY ALL

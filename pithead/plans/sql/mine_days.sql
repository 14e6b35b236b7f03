SELECT site_id, date, mine_id, count(*) AS log_count, sum(tons) AS tons, avg(quality_grade) AS average_quality_grade
FROM {{counted_logs}}
GROUP BY ALL

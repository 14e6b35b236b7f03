SELECT * REPLACE (
    CAST(CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END AS DECIMAL(10, 2)) AS tons_extracted
)
FROM production_logs

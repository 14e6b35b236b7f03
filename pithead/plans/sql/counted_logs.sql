-- The logs with their month, and the tons that they count for.
SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start, greatest(coalesce(tons_extracted, 0), 0) AS tons
FROM production_logs

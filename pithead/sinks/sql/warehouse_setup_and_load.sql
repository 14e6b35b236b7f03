SELECT * REPLACE (
    CAST(CAST(tons_extracted AS VARCHAR) AS DOUBLE) AS tons_extracted,
    CAST(CAST(quality_grade AS VARCHAR) AS FLOAT) AS quality_grade
)
FROM production_logs

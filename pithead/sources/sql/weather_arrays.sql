-- Each weather response with its outcome and its three arrays.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM weather_responses
),
arrays AS (
    SELECT *,
           json_extract(doc, '$.daily.time[*]') AS times,
           json_extract(doc, '$.daily.temperature_2m_mean[*]') AS temperatures,
           json_extract(doc, '$.daily.precipitation_sum[*]') AS rainfalls
    FROM parsed
)
SELECT response_id, site_id, start_date, end_date,
       list_transform(times, lambda v: v ->> '$') AS times,
       list_transform(temperatures, lambda v: TRY_CAST(v ->> '$' AS DOUBLE)) AS temperatures,
       list_transform(rainfalls, lambda v: TRY_CAST(v ->> '$' AS DOUBLE)) AS rainfalls,
       CASE
           WHEN http_status IS NULL THEN 'no_answer'
           WHEN http_status >= 400 THEN 'http_error'
           WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
             OR json_type(doc, '$.daily') NOT IN ('OBJECT', 'NULL')
             OR json_type(doc, '$.daily.time') NOT IN ('ARRAY', 'NULL')
             OR json_type(doc, '$.daily.temperature_2m_mean') NOT IN ('ARRAY', 'NULL')
             OR json_type(doc, '$.daily.precipitation_sum') NOT IN ('ARRAY', 'NULL')
             OR len(list_filter(times, lambda v: json_type(v) NOT IN ('VARCHAR', 'NULL'))) > 0
             OR len(list_filter(
                    temperatures || rainfalls, lambda v: json_type(v) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                )) > 0
               THEN 'malformed'
           WHEN len(times) <> len(temperatures) OR len(times) <> len(rainfalls) THEN 'ragged'
           WHEN len(times) = 0 THEN 'empty'
           ELSE 'ok'
       END AS outcome
FROM arrays

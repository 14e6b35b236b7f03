-- One row per array position of the usable weather responses.
SELECT *, CASE WHEN regexp_full_match(time, '\d{4}-\d\d-\d\d') THEN TRY_CAST(time AS DATE) END AS date
FROM (
    SELECT response_id, CAST(generate_subscripts(times, 1) AS INTEGER) AS entry_no, site_id, unnest(times) AS time,
           unnest(temperatures) AS temperature_2m_mean, unnest(rainfalls) AS precipitation_sum
    FROM {{weather_arrays}}
    WHERE outcome = 'ok'
)

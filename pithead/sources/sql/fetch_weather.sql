SELECT site_id, start_date, end_date,
       'latitude=' || latitude || '&longitude=' || longitude || '&daily=temperature_2m_mean,precipitation_sum'
           || '&timezone=' || timezone || '&start_date=' || start_date || '&end_date=' || end_date AS request,
       CASE WHEN http_status < 400 THEN body END AS body,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error' END AS error
FROM {{answered_requests}}

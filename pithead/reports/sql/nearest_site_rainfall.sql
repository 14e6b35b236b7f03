WITH known AS (SELECT * FROM {{known_weather}} WHERE precipitation_sum IS NOT NULL),
lacking AS (SELECT DISTINCT site_id, date FROM production_logs ANTI JOIN known USING (site_id, date)),
places AS (SELECT site_id, radians(latitude) AS north, radians(longitude) AS east FROM sites),
nearest AS (
    SELECT lacking.site_id, lacking.date, source.site_id AS source_site_id,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin((source.north - own.north) / 2), 2)
               + cos(source.north) * cos(own.north) * pow(sin((source.east - own.east) / 2), 2)
           ))) AS distance_km,
           precipitation_sum AS rainfall_mm
    FROM lacking
    JOIN places own ON own.site_id = lacking.site_id
    JOIN known ON known.date = lacking.date
    JOIN places source ON source.site_id = known.site_id
    QUALIFY row_number() OVER (
        PARTITION BY lacking.site_id, lacking.date ORDER BY round(distance_km * 1000), source_site_id
    ) = 1
)
SELECT * FROM lacking LEFT JOIN nearest USING (site_id, date)

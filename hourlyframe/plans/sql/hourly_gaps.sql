-- Runs of missing clock hours inside each request's series, per group.
WITH t AS (
  SELECT request_id, 'basic_weather' AS group_name, time, latitude, longitude FROM basic_hours
  UNION ALL SELECT request_id, 'solar_radiation', time, latitude, longitude FROM solar_hours
  UNION ALL SELECT request_id, 'soil', time, latitude, longitude FROM soil_hours
),
h AS (
  SELECT request_id, group_name, date_trunc('hour', time) AS hour, min(latitude) AS latitude, min(longitude) AS longitude
  FROM t WHERE time IS NOT NULL GROUP BY 1, 2, 3
),
n AS (SELECT *, lead(hour) OVER (PARTITION BY request_id, group_name ORDER BY hour) AS following FROM h)
SELECT request_id, group_name, CAST(hour + INTERVAL 1 HOUR AS TIMESTAMP) AS gap_start,
  CAST(following - INTERVAL 1 HOUR AS TIMESTAMP) AS gap_end, date_diff('hour', hour, following) - 1 AS hours, latitude, longitude
FROM n WHERE following > hour + INTERVAL 1 HOUR

-- Monthly precipitation per site, each (site, time, value) once.
WITH b AS (
  SELECT * FROM basic_hours
  WHERE time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND precipitation IS NOT NULL AND NOT isnan(precipitation)
),
t AS (SELECT DISTINCT latitude, longitude, time, precipitation FROM b),
s AS (
  SELECT latitude, longitude, CAST(date_trunc('month', CAST(time AS DATE)) AS TIMESTAMP) AS month,
    count(DISTINCT time) AS hours,
    count(DISTINCT CASE WHEN precipitation > 0 THEN time END) AS wet_hours,
    round_even(CAST(sum(CAST(precipitation AS DECIMAL(18,6))) AS DOUBLE) * 100, 0) / 100 + 0.0 AS precipitation_sum,
    round_even(max(precipitation) * 100, 0) / 100 + 0.0 AS precipitation_max
  FROM t GROUP BY 1, 2, 3
),
r AS (
  SELECT latitude, longitude, CAST(date_trunc('month', CAST(time AS DATE)) AS TIMESTAMP) AS month,
    count(DISTINCT request_id) AS requests
  FROM b GROUP BY 1, 2, 3
)
SELECT s.latitude, s.longitude, s.month, s.hours, s.wet_hours, r.requests, s.precipitation_sum, s.precipitation_max
FROM s JOIN r ON s.latitude = r.latitude AND s.longitude = r.longitude AND s.month = r.month

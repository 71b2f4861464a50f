-- Daily temperature per site, each (site, time, value) once.
WITH b AS (
  SELECT * FROM basic_hours
  WHERE time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND temperature_2m IS NOT NULL AND NOT isnan(temperature_2m)
),
t AS (SELECT DISTINCT latitude, longitude, time, temperature_2m FROM b),
s AS (
  SELECT latitude, longitude, CAST(time AS DATE) AS date, count(DISTINCT time) AS hours,
    round_even((CAST(sum(CAST(temperature_2m AS DECIMAL(18,6))) AS DOUBLE) / count(temperature_2m)) * 100, 0) / 100 + 0.0 AS temperature_mean,
    round_even((min(temperature_2m)) * 100, 0) / 100 + 0.0 AS temperature_min,
    round_even((max(temperature_2m)) * 100, 0) / 100 + 0.0 AS temperature_max
  FROM t GROUP BY latitude, longitude, CAST(time AS DATE)
),
r AS (SELECT latitude, longitude, CAST(time AS DATE) AS date, count(DISTINCT request_id) AS requests FROM b GROUP BY 1, 2, 3)
SELECT s.latitude, s.longitude, s.date, s.hours, r.requests, s.temperature_mean, s.temperature_min, s.temperature_max
FROM s JOIN r ON s.latitude = r.latitude AND s.longitude = r.longitude AND s.date = r.date

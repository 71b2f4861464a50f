-- The 24 hours with most precipitation per site and year of their start.
WITH r AS (
  SELECT DISTINCT latitude, longitude, time, precipitation AS v FROM basic_hours
  WHERE time IS NOT NULL AND v IS NOT NULL AND NOT isnan(v)
),
starts AS (SELECT DISTINCT latitude, longitude, time AS window_start FROM r),
windows AS (
  SELECT s.latitude, s.longitude, s.window_start, count(DISTINCT r.time) AS hours,
    round_even(CAST(sum(CAST(r.v AS DECIMAL(18,6))) AS DOUBLE) * 100, 0) / 100 + 0.0 AS total
  FROM starts s JOIN r ON r.latitude = s.latitude AND r.longitude = s.longitude
    AND r.time >= s.window_start AND r.time < s.window_start + INTERVAL 1 DAY
  GROUP BY s.latitude, s.longitude, s.window_start
)
SELECT latitude, longitude, CAST(year(window_start) AS INTEGER) AS year, window_start, total, hours
FROM windows
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, year(window_start) ORDER BY total DESC, window_start) = 1

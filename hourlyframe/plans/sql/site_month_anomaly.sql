-- Monthly mean temperature per site against the same calendar month of all years.
WITH r AS (
  SELECT DISTINCT latitude, longitude, time, temperature_2m AS v FROM basic_hours
  WHERE time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND v IS NOT NULL AND NOT isnan(v)
),
m AS (
  SELECT latitude, longitude, CAST(date_trunc('month', CAST(time AS DATE)) AS DATE) AS month,
    count(DISTINCT time) AS hours, CAST(sum(CAST(v AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS mean
  FROM r GROUP BY 1, 2, 3
),
y AS (
  SELECT latitude, longitude, month(time) AS calendar_month, count(DISTINCT year(time)) AS years,
    CAST(sum(CAST(v AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS normal
  FROM r GROUP BY 1, 2, 3
)
SELECT m.latitude, m.longitude, m.month, m.hours, y.years, round_even(mean * 100, 0) / 100 + 0.0 AS temperature_mean,
  round_even(normal * 100, 0) / 100 + 0.0 AS normal, round_even((mean - normal) * 100, 0) / 100 + 0.0 AS anomaly
FROM m JOIN y ON m.latitude = y.latitude AND m.longitude = y.longitude AND month(m.month) = y.calendar_month

-- Daily direction and steadiness of the vector sum of a request's winds.
WITH winds AS (
  SELECT request_id, CAST(CAST(time AS DATE) AS TIMESTAMP) AS time, wind_speed_10m AS way,
    wind_speed_10m * sin(radians(wind_direction_10m)) AS east, wind_speed_10m * cos(radians(wind_direction_10m)) AS north
  FROM basic_hours
  WHERE time IS NOT NULL AND isfinite(wind_direction_10m) AND isfinite(wind_speed_10m) AND wind_speed_10m >= 0
),
sums AS (
  SELECT request_id, time, count(*) AS readings, fsum(way) AS way, fsum(east) AS east, fsum(north) AS north
  FROM winds GROUP BY request_id, time
),
rounded AS (
  SELECT request_id, time, readings, round_even(degrees(atan2(east, north)) * 100, 0) / 100 AS direction,
    CASE WHEN way > 0 THEN round_even(sqrt(east * east + north * north) / way * 100, 0) / 100 ELSE 0.0 END AS steadiness
  FROM sums
)
SELECT request_id, time, readings,
  CASE WHEN steadiness > 0 THEN round_even((CASE WHEN direction < 0 THEN direction + 360 ELSE direction END) * 100, 0) / 100 + 0.0 END AS direction,
  steadiness
FROM rounded

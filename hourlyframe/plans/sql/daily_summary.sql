-- Daily summary of every basic variable per request, one row per variable.
WITH h AS (
  SELECT request_id, time,
    CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
    CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END AS apparent_temperature,
    CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END AS relative_humidity_2m,
    CASE WHEN isnan(dewpoint_2m) THEN NULL ELSE dewpoint_2m END AS dewpoint_2m,
    CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
    CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain,
    CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END AS snowfall,
    CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m,
    CASE WHEN isnan(wind_direction_10m) THEN NULL ELSE wind_direction_10m END AS wind_direction_10m,
    CASE WHEN isnan(pressure_msl) THEN NULL ELSE pressure_msl END AS pressure_msl,
    CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END AS surface_pressure,
    CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover,
    CASE WHEN isnan(cloud_cover_low) THEN NULL ELSE cloud_cover_low END AS cloud_cover_low,
    CASE WHEN isnan(cloud_cover_mid) THEN NULL ELSE cloud_cover_mid END AS cloud_cover_mid,
    CASE WHEN isnan(cloud_cover_high) THEN NULL ELSE cloud_cover_high END AS cloud_cover_high
  FROM basic_hours WHERE time IS NOT NULL
),
l AS (
  SELECT request_id, time, s.variable AS variable, s.value AS value FROM (SELECT request_id, time, unnest([{'variable': 'temperature_2m', 'value': temperature_2m}, {'variable': 'apparent_temperature', 'value': apparent_temperature}, {'variable': 'relative_humidity_2m', 'value': relative_humidity_2m}, {'variable': 'dewpoint_2m', 'value': dewpoint_2m}, {'variable': 'precipitation', 'value': precipitation}, {'variable': 'rain', 'value': rain}, {'variable': 'snowfall', 'value': snowfall}, {'variable': 'wind_speed_10m', 'value': wind_speed_10m}, {'variable': 'wind_direction_10m', 'value': wind_direction_10m}, {'variable': 'pressure_msl', 'value': pressure_msl}, {'variable': 'surface_pressure', 'value': surface_pressure}, {'variable': 'cloud_cover', 'value': cloud_cover}, {'variable': 'cloud_cover_low', 'value': cloud_cover_low}, {'variable': 'cloud_cover_mid', 'value': cloud_cover_mid}, {'variable': 'cloud_cover_high', 'value': cloud_cover_high}]) AS s FROM h)
)
SELECT request_id, CAST(time AS DATE) AS date, variable,
  round_even((CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(value), 0)) * 100, 0) / 100 + 0.0 AS mean,
  round_even((min(value)) * 100, 0) / 100 + 0.0 AS min,
  round_even((max(value)) * 100, 0) / 100 + 0.0 AS max,
  round_even((coalesce(CAST(sum(CAST(value AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS sum
FROM l
GROUP BY request_id, CAST(time AS DATE), variable

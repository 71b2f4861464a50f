-- The daily basic rollup as read back from JSON Lines: time as epoch milliseconds.
WITH d AS (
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
)
SELECT request_id, CAST(CAST(time AS DATE) AS TIMESTAMP) AS time,
  round_even((CAST(sum(CAST(temperature_2m AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(temperature_2m), 0)) * 100, 0) / 100 + 0.0 AS temperature_2m_mean,
  round_even((min(temperature_2m)) * 100, 0) / 100 + 0.0 AS temperature_2m_min,
  round_even((max(temperature_2m)) * 100, 0) / 100 + 0.0 AS temperature_2m_max,
  round_even((CAST(sum(CAST(apparent_temperature AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(apparent_temperature), 0)) * 100, 0) / 100 + 0.0 AS apparent_temperature_mean,
  round_even((min(apparent_temperature)) * 100, 0) / 100 + 0.0 AS apparent_temperature_min,
  round_even((max(apparent_temperature)) * 100, 0) / 100 + 0.0 AS apparent_temperature_max,
  round_even((CAST(sum(CAST(relative_humidity_2m AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(relative_humidity_2m), 0)) * 100, 0) / 100 + 0.0 AS relative_humidity_2m_mean,
  round_even((min(relative_humidity_2m)) * 100, 0) / 100 + 0.0 AS relative_humidity_2m_min,
  round_even((max(relative_humidity_2m)) * 100, 0) / 100 + 0.0 AS relative_humidity_2m_max,
  round_even((CAST(sum(CAST(dewpoint_2m AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(dewpoint_2m), 0)) * 100, 0) / 100 + 0.0 AS dewpoint_2m_mean,
  round_even((min(dewpoint_2m)) * 100, 0) / 100 + 0.0 AS dewpoint_2m_min,
  round_even((max(dewpoint_2m)) * 100, 0) / 100 + 0.0 AS dewpoint_2m_max,
  round_even((CAST(sum(CAST(precipitation AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(precipitation), 0)) * 100, 0) / 100 + 0.0 AS precipitation_mean,
  round_even((min(precipitation)) * 100, 0) / 100 + 0.0 AS precipitation_min,
  round_even((max(precipitation)) * 100, 0) / 100 + 0.0 AS precipitation_max,
  round_even((CAST(sum(CAST(rain AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(rain), 0)) * 100, 0) / 100 + 0.0 AS rain_mean,
  round_even((min(rain)) * 100, 0) / 100 + 0.0 AS rain_min,
  round_even((max(rain)) * 100, 0) / 100 + 0.0 AS rain_max,
  round_even((CAST(sum(CAST(snowfall AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(snowfall), 0)) * 100, 0) / 100 + 0.0 AS snowfall_mean,
  round_even((min(snowfall)) * 100, 0) / 100 + 0.0 AS snowfall_min,
  round_even((max(snowfall)) * 100, 0) / 100 + 0.0 AS snowfall_max,
  round_even((CAST(sum(CAST(wind_speed_10m AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(wind_speed_10m), 0)) * 100, 0) / 100 + 0.0 AS wind_speed_10m_mean,
  round_even((min(wind_speed_10m)) * 100, 0) / 100 + 0.0 AS wind_speed_10m_min,
  round_even((max(wind_speed_10m)) * 100, 0) / 100 + 0.0 AS wind_speed_10m_max,
  round_even((CAST(sum(CAST(wind_direction_10m AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(wind_direction_10m), 0)) * 100, 0) / 100 + 0.0 AS wind_direction_10m_mean,
  round_even((min(wind_direction_10m)) * 100, 0) / 100 + 0.0 AS wind_direction_10m_min,
  round_even((max(wind_direction_10m)) * 100, 0) / 100 + 0.0 AS wind_direction_10m_max,
  round_even((CAST(sum(CAST(pressure_msl AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(pressure_msl), 0)) * 100, 0) / 100 + 0.0 AS pressure_msl_mean,
  round_even((min(pressure_msl)) * 100, 0) / 100 + 0.0 AS pressure_msl_min,
  round_even((max(pressure_msl)) * 100, 0) / 100 + 0.0 AS pressure_msl_max,
  round_even((CAST(sum(CAST(surface_pressure AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(surface_pressure), 0)) * 100, 0) / 100 + 0.0 AS surface_pressure_mean,
  round_even((min(surface_pressure)) * 100, 0) / 100 + 0.0 AS surface_pressure_min,
  round_even((max(surface_pressure)) * 100, 0) / 100 + 0.0 AS surface_pressure_max,
  round_even((CAST(sum(CAST(cloud_cover AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(cloud_cover), 0)) * 100, 0) / 100 + 0.0 AS cloud_cover_mean,
  round_even((min(cloud_cover)) * 100, 0) / 100 + 0.0 AS cloud_cover_min,
  round_even((max(cloud_cover)) * 100, 0) / 100 + 0.0 AS cloud_cover_max,
  round_even((CAST(sum(CAST(cloud_cover_low AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(cloud_cover_low), 0)) * 100, 0) / 100 + 0.0 AS cloud_cover_low_mean,
  round_even((min(cloud_cover_low)) * 100, 0) / 100 + 0.0 AS cloud_cover_low_min,
  round_even((max(cloud_cover_low)) * 100, 0) / 100 + 0.0 AS cloud_cover_low_max,
  round_even((CAST(sum(CAST(cloud_cover_mid AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(cloud_cover_mid), 0)) * 100, 0) / 100 + 0.0 AS cloud_cover_mid_mean,
  round_even((min(cloud_cover_mid)) * 100, 0) / 100 + 0.0 AS cloud_cover_mid_min,
  round_even((max(cloud_cover_mid)) * 100, 0) / 100 + 0.0 AS cloud_cover_mid_max,
  round_even((CAST(sum(CAST(cloud_cover_high AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(cloud_cover_high), 0)) * 100, 0) / 100 + 0.0 AS cloud_cover_high_mean,
  round_even((min(cloud_cover_high)) * 100, 0) / 100 + 0.0 AS cloud_cover_high_min,
  round_even((max(cloud_cover_high)) * 100, 0) / 100 + 0.0 AS cloud_cover_high_max
FROM h
GROUP BY request_id, CAST(CAST(time AS DATE) AS TIMESTAMP)
)
SELECT request_id, epoch_ms(time) AS time, temperature_2m_mean, temperature_2m_min, temperature_2m_max, apparent_temperature_mean, apparent_temperature_min, apparent_temperature_max, relative_humidity_2m_mean, relative_humidity_2m_min, relative_humidity_2m_max, dewpoint_2m_mean, dewpoint_2m_min, dewpoint_2m_max, precipitation_mean, precipitation_min, precipitation_max, rain_mean, rain_min, rain_max, snowfall_mean, snowfall_min, snowfall_max, wind_speed_10m_mean, wind_speed_10m_min, wind_speed_10m_max, wind_direction_10m_mean, wind_direction_10m_min, wind_direction_10m_max, pressure_msl_mean, pressure_msl_min, pressure_msl_max, surface_pressure_mean, surface_pressure_min, surface_pressure_max, cloud_cover_mean, cloud_cover_min, cloud_cover_max, cloud_cover_low_mean, cloud_cover_low_min, cloud_cover_low_max, cloud_cover_mid_mean, cloud_cover_mid_min, cloud_cover_mid_max, cloud_cover_high_mean, cloud_cover_high_min, cloud_cover_high_max FROM d

-- Aligned hourly rows as read back from CSV: time as text, NaN as null.
WITH a AS (
  SELECT coalesce(b.request_id, s.request_id, o.request_id) AS request_id,
    coalesce(b.time, s.time, o.time) AS time,
    b.temperature_2m AS temperature_2m,
    b.apparent_temperature AS apparent_temperature,
    b.relative_humidity_2m AS relative_humidity_2m,
    b.dewpoint_2m AS dewpoint_2m,
    b.precipitation AS precipitation,
    b.rain AS rain,
    b.snowfall AS snowfall,
    b.wind_speed_10m AS wind_speed_10m,
    b.wind_direction_10m AS wind_direction_10m,
    b.pressure_msl AS pressure_msl,
    b.surface_pressure AS surface_pressure,
    b.cloud_cover AS cloud_cover,
    b.cloud_cover_low AS cloud_cover_low,
    b.cloud_cover_mid AS cloud_cover_mid,
    b.cloud_cover_high AS cloud_cover_high,
    s.shortwave_radiation AS shortwave_radiation,
    s.direct_radiation AS direct_radiation,
    s.diffuse_radiation AS diffuse_radiation,
    o.soil_temperature_0cm AS soil_temperature_0cm,
    o.soil_temperature_6cm AS soil_temperature_6cm,
    o.soil_moisture_0_1cm AS soil_moisture_0_1cm
  FROM basic_hours b
  FULL OUTER JOIN solar_hours s
    ON b.request_id = s.request_id AND b.time IS NOT DISTINCT FROM s.time
  FULL OUTER JOIN soil_hours o
    ON coalesce(b.request_id, s.request_id) = o.request_id
   AND coalesce(b.time, s.time) IS NOT DISTINCT FROM o.time
)
SELECT request_id, strftime(time, '%Y-%m-%d %H:%M:%S') AS time,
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
  CASE WHEN isnan(cloud_cover_high) THEN NULL ELSE cloud_cover_high END AS cloud_cover_high,
  CASE WHEN isnan(shortwave_radiation) THEN NULL ELSE shortwave_radiation END AS shortwave_radiation,
  CASE WHEN isnan(direct_radiation) THEN NULL ELSE direct_radiation END AS direct_radiation,
  CASE WHEN isnan(diffuse_radiation) THEN NULL ELSE diffuse_radiation END AS diffuse_radiation,
  CASE WHEN isnan(soil_temperature_0cm) THEN NULL ELSE soil_temperature_0cm END AS soil_temperature_0cm,
  CASE WHEN isnan(soil_temperature_6cm) THEN NULL ELSE soil_temperature_6cm END AS soil_temperature_6cm,
  CASE WHEN isnan(soil_moisture_0_1cm) THEN NULL ELSE soil_moisture_0_1cm END AS soil_moisture_0_1cm
FROM a

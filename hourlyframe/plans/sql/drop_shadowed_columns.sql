-- Basic and solar aligned; location from the basic side only.
SELECT coalesce(b.request_id, s.request_id) AS request_id, coalesce(b.time, s.time) AS time,
  b.latitude AS latitude, b.longitude AS longitude,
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
  s.diffuse_radiation AS diffuse_radiation
FROM basic_hours b FULL OUTER JOIN solar_hours s
  ON b.request_id = s.request_id AND b.time IS NOT DISTINCT FROM s.time

-- Daily mean, min and max of all catalog variables per request over the aligned groups.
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
),
l AS (
  SELECT request_id, time, s.grp AS grp, s.variable AS variable, s.value AS value
  FROM (SELECT request_id, time, unnest([{'grp': 'basic_weather', 'variable': 'temperature_2m', 'value': CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END}, {'grp': 'basic_weather', 'variable': 'apparent_temperature', 'value': CASE WHEN isnan(apparent_temperature) THEN NULL ELSE apparent_temperature END}, {'grp': 'basic_weather', 'variable': 'relative_humidity_2m', 'value': CASE WHEN isnan(relative_humidity_2m) THEN NULL ELSE relative_humidity_2m END}, {'grp': 'basic_weather', 'variable': 'dewpoint_2m', 'value': CASE WHEN isnan(dewpoint_2m) THEN NULL ELSE dewpoint_2m END}, {'grp': 'basic_weather', 'variable': 'precipitation', 'value': CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END}, {'grp': 'basic_weather', 'variable': 'rain', 'value': CASE WHEN isnan(rain) THEN NULL ELSE rain END}, {'grp': 'basic_weather', 'variable': 'snowfall', 'value': CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END}, {'grp': 'basic_weather', 'variable': 'wind_speed_10m', 'value': CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END}, {'grp': 'basic_weather', 'variable': 'wind_direction_10m', 'value': CASE WHEN isnan(wind_direction_10m) THEN NULL ELSE wind_direction_10m END}, {'grp': 'basic_weather', 'variable': 'pressure_msl', 'value': CASE WHEN isnan(pressure_msl) THEN NULL ELSE pressure_msl END}, {'grp': 'basic_weather', 'variable': 'surface_pressure', 'value': CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END}, {'grp': 'basic_weather', 'variable': 'cloud_cover', 'value': CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END}, {'grp': 'basic_weather', 'variable': 'cloud_cover_low', 'value': CASE WHEN isnan(cloud_cover_low) THEN NULL ELSE cloud_cover_low END}, {'grp': 'basic_weather', 'variable': 'cloud_cover_mid', 'value': CASE WHEN isnan(cloud_cover_mid) THEN NULL ELSE cloud_cover_mid END}, {'grp': 'basic_weather', 'variable': 'cloud_cover_high', 'value': CASE WHEN isnan(cloud_cover_high) THEN NULL ELSE cloud_cover_high END}, {'grp': 'solar_radiation', 'variable': 'shortwave_radiation', 'value': CASE WHEN isnan(shortwave_radiation) THEN NULL ELSE shortwave_radiation END}, {'grp': 'solar_radiation', 'variable': 'direct_radiation', 'value': CASE WHEN isnan(direct_radiation) THEN NULL ELSE direct_radiation END}, {'grp': 'solar_radiation', 'variable': 'diffuse_radiation', 'value': CASE WHEN isnan(diffuse_radiation) THEN NULL ELSE diffuse_radiation END}, {'grp': 'soil', 'variable': 'soil_temperature_0cm', 'value': CASE WHEN isnan(soil_temperature_0cm) THEN NULL ELSE soil_temperature_0cm END}, {'grp': 'soil', 'variable': 'soil_temperature_6cm', 'value': CASE WHEN isnan(soil_temperature_6cm) THEN NULL ELSE soil_temperature_6cm END}, {'grp': 'soil', 'variable': 'soil_moisture_0_1cm', 'value': CASE WHEN isnan(soil_moisture_0_1cm) THEN NULL ELSE soil_moisture_0_1cm END}]) AS s FROM a WHERE time IS NOT NULL)
),
p AS (
  SELECT DISTINCT request_id, 'basic_weather' AS grp FROM basic_hours
  UNION ALL SELECT DISTINCT request_id, 'solar_radiation' AS grp FROM solar_hours
  UNION ALL SELECT DISTINCT request_id, 'soil' AS grp FROM soil_hours
)
SELECT l.request_id AS request_id, CAST(CAST(l.time AS DATE) AS TIMESTAMP) AS time, l.variable AS variable,
  CASE WHEN p.grp IS NULL THEN NULL ELSE round_even((CAST(sum(CAST(l.value AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(l.value), 0)) * 100, 0) / 100 + 0.0 END AS mean,
  CASE WHEN p.grp IS NULL THEN NULL ELSE round_even((min(l.value)) * 100, 0) / 100 + 0.0 END AS min,
  CASE WHEN p.grp IS NULL THEN NULL ELSE round_even((max(l.value)) * 100, 0) / 100 + 0.0 END AS max
FROM l LEFT JOIN p ON l.request_id = p.request_id AND l.grp = p.grp
GROUP BY l.request_id, CAST(CAST(l.time AS DATE) AS TIMESTAMP), l.variable, p.grp

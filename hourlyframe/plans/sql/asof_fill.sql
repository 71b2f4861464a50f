-- The merged series; a missing reading is the last one of the three hours before.
WITH rows AS (
  SELECT * FROM (FROM basic_hours UNION ALL BY NAME FROM solar_hours UNION ALL BY NAME FROM soil_hours)
  WHERE time IS NOT NULL
),
merged AS (
  SELECT latitude, longitude, time, count(DISTINCT request_id) AS requests,
    max(temperature_2m) FILTER (NOT isnan(temperature_2m)) AS temperature_2m,
    max(apparent_temperature) FILTER (NOT isnan(apparent_temperature)) AS apparent_temperature,
    max(relative_humidity_2m) FILTER (NOT isnan(relative_humidity_2m)) AS relative_humidity_2m,
    max(dewpoint_2m) FILTER (NOT isnan(dewpoint_2m)) AS dewpoint_2m,
    max(precipitation) FILTER (NOT isnan(precipitation)) AS precipitation,
    max(rain) FILTER (NOT isnan(rain)) AS rain, max(snowfall) FILTER (NOT isnan(snowfall)) AS snowfall,
    max(wind_speed_10m) FILTER (NOT isnan(wind_speed_10m)) AS wind_speed_10m,
    max(wind_direction_10m) FILTER (NOT isnan(wind_direction_10m)) AS wind_direction_10m,
    max(pressure_msl) FILTER (NOT isnan(pressure_msl)) AS pressure_msl,
    max(surface_pressure) FILTER (NOT isnan(surface_pressure)) AS surface_pressure,
    max(cloud_cover) FILTER (NOT isnan(cloud_cover)) AS cloud_cover,
    max(cloud_cover_low) FILTER (NOT isnan(cloud_cover_low)) AS cloud_cover_low,
    max(cloud_cover_mid) FILTER (NOT isnan(cloud_cover_mid)) AS cloud_cover_mid,
    max(cloud_cover_high) FILTER (NOT isnan(cloud_cover_high)) AS cloud_cover_high,
    max(shortwave_radiation) FILTER (NOT isnan(shortwave_radiation)) AS shortwave_radiation,
    max(direct_radiation) FILTER (NOT isnan(direct_radiation)) AS direct_radiation,
    max(diffuse_radiation) FILTER (NOT isnan(diffuse_radiation)) AS diffuse_radiation,
    max(soil_temperature_0cm) FILTER (NOT isnan(soil_temperature_0cm)) AS soil_temperature_0cm,
    max(soil_temperature_6cm) FILTER (NOT isnan(soil_temperature_6cm)) AS soil_temperature_6cm,
    max(soil_moisture_0_1cm) FILTER (NOT isnan(soil_moisture_0_1cm)) AS soil_moisture_0_1cm
  FROM rows GROUP BY latitude, longitude, time
),
filled AS (
  SELECT latitude, longitude, time,
    last_value(temperature_2m IGNORE NULLS) OVER w AS temperature_2m,
    last_value(apparent_temperature IGNORE NULLS) OVER w AS apparent_temperature,
    last_value(relative_humidity_2m IGNORE NULLS) OVER w AS relative_humidity_2m,
    last_value(dewpoint_2m IGNORE NULLS) OVER w AS dewpoint_2m,
    last_value(precipitation IGNORE NULLS) OVER w AS precipitation, last_value(rain IGNORE NULLS) OVER w AS rain,
    last_value(snowfall IGNORE NULLS) OVER w AS snowfall,
    last_value(wind_speed_10m IGNORE NULLS) OVER w AS wind_speed_10m,
    last_value(wind_direction_10m IGNORE NULLS) OVER w AS wind_direction_10m,
    last_value(pressure_msl IGNORE NULLS) OVER w AS pressure_msl,
    last_value(surface_pressure IGNORE NULLS) OVER w AS surface_pressure,
    last_value(cloud_cover IGNORE NULLS) OVER w AS cloud_cover,
    last_value(cloud_cover_low IGNORE NULLS) OVER w AS cloud_cover_low,
    last_value(cloud_cover_mid IGNORE NULLS) OVER w AS cloud_cover_mid,
    last_value(cloud_cover_high IGNORE NULLS) OVER w AS cloud_cover_high,
    last_value(shortwave_radiation IGNORE NULLS) OVER w AS shortwave_radiation,
    last_value(direct_radiation IGNORE NULLS) OVER w AS direct_radiation,
    last_value(diffuse_radiation IGNORE NULLS) OVER w AS diffuse_radiation,
    last_value(soil_temperature_0cm IGNORE NULLS) OVER w AS soil_temperature_0cm,
    last_value(soil_temperature_6cm IGNORE NULLS) OVER w AS soil_temperature_6cm,
    last_value(soil_moisture_0_1cm IGNORE NULLS) OVER w AS soil_moisture_0_1cm
  FROM merged
  WINDOW w AS (PARTITION BY latitude, longitude ORDER BY time RANGE BETWEEN INTERVAL 180 MINUTE PRECEDING AND CURRENT ROW)
)
SELECT f.latitude, f.longitude, f.time,
  CAST((f.temperature_2m IS NOT NULL AND m.temperature_2m IS NULL)::INT +
    (f.apparent_temperature IS NOT NULL AND m.apparent_temperature IS NULL)::INT +
    (f.relative_humidity_2m IS NOT NULL AND m.relative_humidity_2m IS NULL)::INT +
    (f.dewpoint_2m IS NOT NULL AND m.dewpoint_2m IS NULL)::INT +
    (f.precipitation IS NOT NULL AND m.precipitation IS NULL)::INT + (f.rain IS NOT NULL AND m.rain IS NULL)::INT +
    (f.snowfall IS NOT NULL AND m.snowfall IS NULL)::INT +
    (f.wind_speed_10m IS NOT NULL AND m.wind_speed_10m IS NULL)::INT +
    (f.wind_direction_10m IS NOT NULL AND m.wind_direction_10m IS NULL)::INT +
    (f.pressure_msl IS NOT NULL AND m.pressure_msl IS NULL)::INT +
    (f.surface_pressure IS NOT NULL AND m.surface_pressure IS NULL)::INT +
    (f.cloud_cover IS NOT NULL AND m.cloud_cover IS NULL)::INT +
    (f.cloud_cover_low IS NOT NULL AND m.cloud_cover_low IS NULL)::INT +
    (f.cloud_cover_mid IS NOT NULL AND m.cloud_cover_mid IS NULL)::INT +
    (f.cloud_cover_high IS NOT NULL AND m.cloud_cover_high IS NULL)::INT +
    (f.shortwave_radiation IS NOT NULL AND m.shortwave_radiation IS NULL)::INT +
    (f.direct_radiation IS NOT NULL AND m.direct_radiation IS NULL)::INT +
    (f.diffuse_radiation IS NOT NULL AND m.diffuse_radiation IS NULL)::INT +
    (f.soil_temperature_0cm IS NOT NULL AND m.soil_temperature_0cm IS NULL)::INT +
    (f.soil_temperature_6cm IS NOT NULL AND m.soil_temperature_6cm IS NULL)::INT +
    (f.soil_moisture_0_1cm IS NOT NULL AND m.soil_moisture_0_1cm IS NULL)::INT AS INTEGER) AS filled,
  f.temperature_2m, f.apparent_temperature, f.relative_humidity_2m, f.dewpoint_2m, f.precipitation, f.rain,
  f.snowfall, f.wind_speed_10m, f.wind_direction_10m, f.pressure_msl, f.surface_pressure, f.cloud_cover,
  f.cloud_cover_low, f.cloud_cover_mid, f.cloud_cover_high, f.shortwave_radiation, f.direct_radiation,
  f.diffuse_radiation, f.soil_temperature_0cm, f.soil_temperature_6cm, f.soil_moisture_0_1cm
FROM filled f JOIN merged m USING (latitude, longitude, time)

-- One hourly series per site: the greatest reading of every variable over all requests.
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
)
SELECT * FROM merged

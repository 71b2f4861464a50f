-- Daily summary of the soil readings as read back from CSV: date as text.
WITH d AS (
WITH h AS (
  SELECT request_id, time,
    CASE WHEN isnan(soil_temperature_0cm) THEN NULL ELSE soil_temperature_0cm END AS soil_temperature_0cm,
    CASE WHEN isnan(soil_temperature_6cm) THEN NULL ELSE soil_temperature_6cm END AS soil_temperature_6cm,
    CASE WHEN isnan(soil_moisture_0_1cm) THEN NULL ELSE soil_moisture_0_1cm END AS soil_moisture_0_1cm
  FROM soil_hours WHERE time IS NOT NULL
)
SELECT request_id, CAST(time AS DATE) AS date,
  round_even((CAST(sum(CAST(soil_temperature_0cm AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_temperature_0cm), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_mean,
  round_even((min(soil_temperature_0cm)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_min,
  round_even((max(soil_temperature_0cm)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_max,
  round_even((coalesce(CAST(sum(CAST(soil_temperature_0cm AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_sum,
  round_even((CAST(sum(CAST(soil_temperature_6cm AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_temperature_6cm), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_mean,
  round_even((min(soil_temperature_6cm)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_min,
  round_even((max(soil_temperature_6cm)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_max,
  round_even((coalesce(CAST(sum(CAST(soil_temperature_6cm AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_sum,
  round_even((CAST(sum(CAST(soil_moisture_0_1cm AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_moisture_0_1cm), 0)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_mean,
  round_even((min(soil_moisture_0_1cm)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_min,
  round_even((max(soil_moisture_0_1cm)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_max,
  round_even((coalesce(CAST(sum(CAST(soil_moisture_0_1cm AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_sum
FROM h
GROUP BY request_id, CAST(time AS DATE)
)
SELECT request_id, strftime(date, '%Y-%m-%d') AS date, soil_temperature_0cm_mean, soil_temperature_0cm_min, soil_temperature_0cm_max, soil_temperature_0cm_sum, soil_temperature_6cm_mean, soil_temperature_6cm_min, soil_temperature_6cm_max, soil_temperature_6cm_sum, soil_moisture_0_1cm_mean, soil_moisture_0_1cm_min, soil_moisture_0_1cm_max, soil_moisture_0_1cm_sum FROM d

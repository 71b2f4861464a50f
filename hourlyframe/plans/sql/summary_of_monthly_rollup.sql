-- Daily summary of the monthly soil rollup.
WITH r AS (
WITH h AS (
  SELECT request_id, time,
    CASE WHEN isnan(soil_temperature_0cm) THEN NULL ELSE soil_temperature_0cm END AS soil_temperature_0cm,
    CASE WHEN isnan(soil_temperature_6cm) THEN NULL ELSE soil_temperature_6cm END AS soil_temperature_6cm,
    CASE WHEN isnan(soil_moisture_0_1cm) THEN NULL ELSE soil_moisture_0_1cm END AS soil_moisture_0_1cm
  FROM soil_hours WHERE time IS NOT NULL
)
SELECT request_id, CAST(date_trunc('month', CAST(time AS DATE)) AS TIMESTAMP) AS time,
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
GROUP BY request_id, CAST(date_trunc('month', CAST(time AS DATE)) AS TIMESTAMP)
)
SELECT request_id, CAST(time AS DATE) AS date,
  round_even((CAST(sum(CAST(soil_temperature_0cm_mean AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_temperature_0cm_mean), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_mean_mean,
  round_even((min(soil_temperature_0cm_mean)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_mean_min,
  round_even((max(soil_temperature_0cm_mean)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_mean_max,
  round_even((coalesce(CAST(sum(CAST(soil_temperature_0cm_mean AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_mean_sum,
  round_even((CAST(sum(CAST(soil_temperature_0cm_min AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_temperature_0cm_min), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_min_mean,
  round_even((min(soil_temperature_0cm_min)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_min_min,
  round_even((max(soil_temperature_0cm_min)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_min_max,
  round_even((coalesce(CAST(sum(CAST(soil_temperature_0cm_min AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_min_sum,
  round_even((CAST(sum(CAST(soil_temperature_0cm_max AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_temperature_0cm_max), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_max_mean,
  round_even((min(soil_temperature_0cm_max)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_max_min,
  round_even((max(soil_temperature_0cm_max)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_max_max,
  round_even((coalesce(CAST(sum(CAST(soil_temperature_0cm_max AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_max_sum,
  round_even((CAST(sum(CAST(soil_temperature_0cm_sum AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_temperature_0cm_sum), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_sum_mean,
  round_even((min(soil_temperature_0cm_sum)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_sum_min,
  round_even((max(soil_temperature_0cm_sum)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_sum_max,
  round_even((coalesce(CAST(sum(CAST(soil_temperature_0cm_sum AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_0cm_sum_sum,
  round_even((CAST(sum(CAST(soil_temperature_6cm_mean AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_temperature_6cm_mean), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_mean_mean,
  round_even((min(soil_temperature_6cm_mean)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_mean_min,
  round_even((max(soil_temperature_6cm_mean)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_mean_max,
  round_even((coalesce(CAST(sum(CAST(soil_temperature_6cm_mean AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_mean_sum,
  round_even((CAST(sum(CAST(soil_temperature_6cm_min AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_temperature_6cm_min), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_min_mean,
  round_even((min(soil_temperature_6cm_min)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_min_min,
  round_even((max(soil_temperature_6cm_min)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_min_max,
  round_even((coalesce(CAST(sum(CAST(soil_temperature_6cm_min AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_min_sum,
  round_even((CAST(sum(CAST(soil_temperature_6cm_max AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_temperature_6cm_max), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_max_mean,
  round_even((min(soil_temperature_6cm_max)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_max_min,
  round_even((max(soil_temperature_6cm_max)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_max_max,
  round_even((coalesce(CAST(sum(CAST(soil_temperature_6cm_max AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_max_sum,
  round_even((CAST(sum(CAST(soil_temperature_6cm_sum AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_temperature_6cm_sum), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_sum_mean,
  round_even((min(soil_temperature_6cm_sum)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_sum_min,
  round_even((max(soil_temperature_6cm_sum)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_sum_max,
  round_even((coalesce(CAST(sum(CAST(soil_temperature_6cm_sum AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_temperature_6cm_sum_sum,
  round_even((CAST(sum(CAST(soil_moisture_0_1cm_mean AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_moisture_0_1cm_mean), 0)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_mean_mean,
  round_even((min(soil_moisture_0_1cm_mean)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_mean_min,
  round_even((max(soil_moisture_0_1cm_mean)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_mean_max,
  round_even((coalesce(CAST(sum(CAST(soil_moisture_0_1cm_mean AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_mean_sum,
  round_even((CAST(sum(CAST(soil_moisture_0_1cm_min AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_moisture_0_1cm_min), 0)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_min_mean,
  round_even((min(soil_moisture_0_1cm_min)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_min_min,
  round_even((max(soil_moisture_0_1cm_min)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_min_max,
  round_even((coalesce(CAST(sum(CAST(soil_moisture_0_1cm_min AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_min_sum,
  round_even((CAST(sum(CAST(soil_moisture_0_1cm_max AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_moisture_0_1cm_max), 0)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_max_mean,
  round_even((min(soil_moisture_0_1cm_max)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_max_min,
  round_even((max(soil_moisture_0_1cm_max)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_max_max,
  round_even((coalesce(CAST(sum(CAST(soil_moisture_0_1cm_max AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_max_sum,
  round_even((CAST(sum(CAST(soil_moisture_0_1cm_sum AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(soil_moisture_0_1cm_sum), 0)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_sum_mean,
  round_even((min(soil_moisture_0_1cm_sum)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_sum_min,
  round_even((max(soil_moisture_0_1cm_sum)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_sum_max,
  round_even((coalesce(CAST(sum(CAST(soil_moisture_0_1cm_sum AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS soil_moisture_0_1cm_sum_sum
FROM r
GROUP BY request_id, CAST(time AS DATE)

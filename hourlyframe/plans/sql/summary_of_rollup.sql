-- Daily summary of the daily solar rollup.
WITH r AS (
WITH h AS (
  SELECT request_id, time,
    CASE WHEN isnan(shortwave_radiation) THEN NULL ELSE shortwave_radiation END AS shortwave_radiation,
    CASE WHEN isnan(direct_radiation) THEN NULL ELSE direct_radiation END AS direct_radiation,
    CASE WHEN isnan(diffuse_radiation) THEN NULL ELSE diffuse_radiation END AS diffuse_radiation
  FROM solar_hours WHERE time IS NOT NULL
)
SELECT request_id, CAST(CAST(time AS DATE) AS TIMESTAMP) AS time,
  round_even((CAST(sum(CAST(shortwave_radiation AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(shortwave_radiation), 0)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_mean,
  round_even((min(shortwave_radiation)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_min,
  round_even((max(shortwave_radiation)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_max,
  round_even((CAST(sum(CAST(direct_radiation AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(direct_radiation), 0)) * 100, 0) / 100 + 0.0 AS direct_radiation_mean,
  round_even((min(direct_radiation)) * 100, 0) / 100 + 0.0 AS direct_radiation_min,
  round_even((max(direct_radiation)) * 100, 0) / 100 + 0.0 AS direct_radiation_max,
  round_even((CAST(sum(CAST(diffuse_radiation AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(diffuse_radiation), 0)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_mean,
  round_even((min(diffuse_radiation)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_min,
  round_even((max(diffuse_radiation)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_max
FROM h
GROUP BY request_id, CAST(CAST(time AS DATE) AS TIMESTAMP)
)
SELECT request_id, CAST(time AS DATE) AS date,
  round_even((CAST(sum(CAST(shortwave_radiation_mean AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(shortwave_radiation_mean), 0)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_mean_mean,
  round_even((min(shortwave_radiation_mean)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_mean_min,
  round_even((max(shortwave_radiation_mean)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_mean_max,
  round_even((coalesce(CAST(sum(CAST(shortwave_radiation_mean AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_mean_sum,
  round_even((CAST(sum(CAST(shortwave_radiation_min AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(shortwave_radiation_min), 0)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_min_mean,
  round_even((min(shortwave_radiation_min)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_min_min,
  round_even((max(shortwave_radiation_min)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_min_max,
  round_even((coalesce(CAST(sum(CAST(shortwave_radiation_min AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_min_sum,
  round_even((CAST(sum(CAST(shortwave_radiation_max AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(shortwave_radiation_max), 0)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_max_mean,
  round_even((min(shortwave_radiation_max)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_max_min,
  round_even((max(shortwave_radiation_max)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_max_max,
  round_even((coalesce(CAST(sum(CAST(shortwave_radiation_max AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS shortwave_radiation_max_sum,
  round_even((CAST(sum(CAST(direct_radiation_mean AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(direct_radiation_mean), 0)) * 100, 0) / 100 + 0.0 AS direct_radiation_mean_mean,
  round_even((min(direct_radiation_mean)) * 100, 0) / 100 + 0.0 AS direct_radiation_mean_min,
  round_even((max(direct_radiation_mean)) * 100, 0) / 100 + 0.0 AS direct_radiation_mean_max,
  round_even((coalesce(CAST(sum(CAST(direct_radiation_mean AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS direct_radiation_mean_sum,
  round_even((CAST(sum(CAST(direct_radiation_min AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(direct_radiation_min), 0)) * 100, 0) / 100 + 0.0 AS direct_radiation_min_mean,
  round_even((min(direct_radiation_min)) * 100, 0) / 100 + 0.0 AS direct_radiation_min_min,
  round_even((max(direct_radiation_min)) * 100, 0) / 100 + 0.0 AS direct_radiation_min_max,
  round_even((coalesce(CAST(sum(CAST(direct_radiation_min AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS direct_radiation_min_sum,
  round_even((CAST(sum(CAST(direct_radiation_max AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(direct_radiation_max), 0)) * 100, 0) / 100 + 0.0 AS direct_radiation_max_mean,
  round_even((min(direct_radiation_max)) * 100, 0) / 100 + 0.0 AS direct_radiation_max_min,
  round_even((max(direct_radiation_max)) * 100, 0) / 100 + 0.0 AS direct_radiation_max_max,
  round_even((coalesce(CAST(sum(CAST(direct_radiation_max AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS direct_radiation_max_sum,
  round_even((CAST(sum(CAST(diffuse_radiation_mean AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(diffuse_radiation_mean), 0)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_mean_mean,
  round_even((min(diffuse_radiation_mean)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_mean_min,
  round_even((max(diffuse_radiation_mean)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_mean_max,
  round_even((coalesce(CAST(sum(CAST(diffuse_radiation_mean AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_mean_sum,
  round_even((CAST(sum(CAST(diffuse_radiation_min AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(diffuse_radiation_min), 0)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_min_mean,
  round_even((min(diffuse_radiation_min)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_min_min,
  round_even((max(diffuse_radiation_min)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_min_max,
  round_even((coalesce(CAST(sum(CAST(diffuse_radiation_min AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_min_sum,
  round_even((CAST(sum(CAST(diffuse_radiation_max AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(diffuse_radiation_max), 0)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_max_mean,
  round_even((min(diffuse_radiation_max)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_max_min,
  round_even((max(diffuse_radiation_max)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_max_max,
  round_even((coalesce(CAST(sum(CAST(diffuse_radiation_max AS DECIMAL(18,6))) AS DOUBLE), 0)) * 100, 0) / 100 + 0.0 AS diffuse_radiation_max_sum
FROM r
GROUP BY request_id, CAST(time AS DATE)

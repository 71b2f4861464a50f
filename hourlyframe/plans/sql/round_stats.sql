-- Soil moisture readings with the statistic rounding.
SELECT request_id, time, soil_moisture_0_1cm, round_even((soil_moisture_0_1cm) * 100, 0) / 100 + 0.0 AS rounded
FROM soil_hours WHERE soil_moisture_0_1cm IS NOT NULL AND NOT isnan(soil_moisture_0_1cm)

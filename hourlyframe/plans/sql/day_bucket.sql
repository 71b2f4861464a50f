-- Calendar day and midnight of every solar reading.
SELECT request_id, time, CAST(time AS DATE) AS day, CAST(CAST(time AS DATE) AS TIMESTAMP) AS day_start FROM solar_hours

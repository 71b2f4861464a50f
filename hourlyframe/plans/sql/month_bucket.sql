-- Month start of every solar reading.
SELECT request_id, time, CAST(date_trunc('month', CAST(time AS DATE)) AS TIMESTAMP) AS month_start FROM solar_hours

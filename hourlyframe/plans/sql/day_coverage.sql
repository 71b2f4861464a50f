-- Rows, distinct hours and repeats per request and day of the basic table.
SELECT request_id, CAST(time AS DATE) AS date, count(*) AS rows, count(DISTINCT time) AS hours,
  count(*) - count(DISTINCT time) AS repeated
FROM basic_hours WHERE time IS NOT NULL
GROUP BY request_id, CAST(time AS DATE)

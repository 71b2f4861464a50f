-- Span, size and missing times of each request's basic series.
SELECT request_id, min(time) AS first_time, max(time) AS last_time, count(*) AS rows,
  count(*) - count(time) AS null_times, count(DISTINCT time) AS distinct_times,
  any_value(latitude) AS latitude, any_value(longitude) AS longitude
FROM basic_hours GROUP BY request_id

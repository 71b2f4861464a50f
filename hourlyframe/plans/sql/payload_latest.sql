-- Latest distinct attempt per (request, group) and its attempt count.
WITH d AS (SELECT DISTINCT * FROM payloads),
r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, group_name ORDER BY fetched_at DESC, call_id DESC) AS rn,
    count(*) OVER (PARTITION BY request_id, group_name) AS attempts
  FROM d
)
SELECT request_id, group_name, call_id, fetched_at, error, body, attempts FROM r WHERE rn = 1

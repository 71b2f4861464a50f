-- Output columns of every rollup grain, in order, from the catalog.
WITH v AS (
  SELECT group_pos, unnest(variables) AS variable, generate_subscripts(variables, 1) AS var_pos FROM group_catalog
),
g(grain, stat, stat_pos, key_column) AS (VALUES
  ('hourly', NULL, 1, 'time'),
  ('daily', 'mean', 1, 'time'), ('daily', 'min', 2, 'time'), ('daily', 'max', 3, 'time'),
  ('monthly', 'mean', 1, 'time'), ('monthly', 'min', 2, 'time'), ('monthly', 'max', 3, 'time'), ('monthly', 'sum', 4, 'time'),
  ('daily_summary', 'mean', 1, 'date'), ('daily_summary', 'min', 2, 'date'), ('daily_summary', 'max', 3, 'date'), ('daily_summary', 'sum', 4, 'date'))
SELECT g.grain, CAST(row_number() OVER (PARTITION BY g.grain ORDER BY v.group_pos, v.var_pos, g.stat_pos) AS INTEGER) AS ordinal,
  CASE WHEN g.stat IS NULL THEN v.variable ELSE v.variable || '_' || g.stat END AS column,
  v.variable, CAST(g.stat AS VARCHAR) AS stat, g.key_column
FROM v CROSS JOIN g

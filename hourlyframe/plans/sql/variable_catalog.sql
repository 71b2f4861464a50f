-- One row per catalog variable with its position in the group and overall.
WITH v AS (
  SELECT group_pos, group_name, unnest(variables) AS variable, CAST(generate_subscripts(variables, 1) AS INTEGER) AS var_pos
  FROM group_catalog
)
SELECT group_name, var_pos, variable, CAST(row_number() OVER (ORDER BY group_pos, var_pos) AS INTEGER) AS position FROM v

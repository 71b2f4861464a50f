-- The catalog's groups with their variables.
SELECT group_pos, group_name, variables, CAST(len(variables) AS INTEGER) AS n_variables FROM group_catalog

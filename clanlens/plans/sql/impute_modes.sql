WITH modes AS (SELECT map(list(column_name), list(mode_value)) AS mode_of FROM ($column_modes))
SELECT clan_tag, coalesce(COLUMNS($categories_names), mode_of[alias(COLUMNS($categories_names))])
FROM (SELECT *, (SELECT mode_of FROM modes) AS mode_of FROM clans)

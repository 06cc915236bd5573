SELECT coalesce(array_to_string(names, ','), '') AS pattern, len(names)::INTEGER AS n_columns,
       count(*) AS n, count(*) / (SELECT count(*) FROM clans) AS share
FROM (
    SELECT [name FOR name, i IN $flags_names || $measures_names
            IF [$flags, $measures][i] IS NULL] AS names
    FROM ($typed_clans)
)
GROUP BY names

SELECT column_name, count(*) AS n_distinct
FROM (SELECT DISTINCT * FROM ($_raw_values))
GROUP BY column_name

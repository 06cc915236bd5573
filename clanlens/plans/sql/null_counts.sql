SELECT column_name, count(*) AS n_null FROM ($_raw_values) WHERE value IS NULL GROUP BY column_name

SELECT column_name, value AS mode_value, count(value) AS n
FROM ($_raw_values)
GROUP BY column_name, value
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1

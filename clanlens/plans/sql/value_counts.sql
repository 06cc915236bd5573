SELECT column_name,
       row_number() OVER (PARTITION BY column_name
                          ORDER BY count(*) DESC, value NULLS LAST)::INTEGER AS place,
       value, count(*) AS n
FROM ($_raw_values)
WHERE column_name IN $categories_names
GROUP BY column_name, value

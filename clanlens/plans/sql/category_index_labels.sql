SELECT column_name, number::VARCHAR AS value, count(*) AS n,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INTEGER - 1
           AS value_index
FROM ($clean_clans) UNPIVOT (number FOR column_name IN ($predictors))
GROUP BY column_name, value

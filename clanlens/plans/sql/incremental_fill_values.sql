SELECT column_name, count(value) AS n_present, count(*) - count(value) AS n_missing,
       if(column_name IN $flags_names, (avg(value) > 0.5)::INTEGER, trunc(avg(value))::INTEGER)
           AS fill_value
FROM (SELECT $_typed_columns FROM ($csv_scan))
     UNPIVOT INCLUDE NULLS (value FOR column_name IN ($flags, $measures))
GROUP BY column_name

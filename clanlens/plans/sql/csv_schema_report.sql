WITH fits AS (
    SELECT column_name,
           bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AS whole,
           bool_and(try_cast(value AS INTEGER) IS NOT NULL) AS in_32_bits,
           bool_and(try_cast(value AS BIGINT) IS NOT NULL) AS in_64_bits,
           bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
               AS numeric,
           bool_and(lower(value) IN ('true', 'false')) AS truth
    FROM ($csv_scan) UNPIVOT (value FOR column_name IN ($export_columns))
    GROUP BY ALL
)
SELECT list_position($export_columns_names, column_name) AS ordinal, column_name,
       CASE WHEN whole AND in_32_bits THEN 'int'
            WHEN whole AND in_64_bits THEN 'bigint'
            WHEN numeric THEN 'double'
            WHEN truth THEN 'boolean'
            ELSE 'string' END AS data_type,
       true AS nullable
FROM unnest($export_columns_names) AS names(column_name) LEFT JOIN fits USING (column_name)

SELECT fetch_day, column_name, count(*) AS n, count(*) - count(value) AS n_missing,
       n_missing / n AS missing_share
FROM (SELECT fetch_day, COLUMNS($export_columns_names)::VARCHAR FROM ($_daily_updates))
     UNPIVOT INCLUDE NULLS (value FOR column_name IN ($export_columns))
GROUP BY fetch_day, column_name

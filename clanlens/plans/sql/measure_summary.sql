SELECT column_name, count(*) AS n_rows, count(value) AS n_present, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM ($_measure_values)
GROUP BY column_name

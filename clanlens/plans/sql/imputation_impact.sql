SELECT column_name, fill_value, count(fill_value) FILTER (value IS NULL) AS n_filled,
       avg(value) AS mean_before, stddev_samp(value) AS stddev_before,
       avg(coalesce(value, fill_value)) AS mean_after,
       stddev_samp(coalesce(value, fill_value)) AS stddev_after
FROM (
    SELECT *, trunc(avg(value) OVER (PARTITION BY column_name))::INTEGER AS fill_value
    FROM ($_measure_values)
)
GROUP BY column_name, fill_value

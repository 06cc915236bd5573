SELECT column_name, count(open) AS n_open, count(other) AS n_other,
       avg(open) AS mean_open, avg(other) AS mean_other,
       sqrt(var_samp(open) / n_open + var_samp(other) / n_other) AS std_error,
       (mean_open - mean_other) / nullif(std_error, 0) AS t_value
FROM (
    SELECT column_name, if(clan_type = 1, value, NULL) AS open,
           if(clan_type = 0, value, NULL) AS other
    FROM ($_measure_values)
)
GROUP BY column_name

SELECT clan_tag, split,
       coalesce((COLUMNS($predictors_names)
                 - avg(if(teaches, COLUMNS($predictors_names), NULL)) OVER ())
                / nullif(stddev_samp(if(teaches, COLUMNS($predictors_names), NULL)) OVER (), 0), 0)
           AS "\0_z"
FROM (SELECT *, split = 'train' AS teaches FROM ($_clean_split))

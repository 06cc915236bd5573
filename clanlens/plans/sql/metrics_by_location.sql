WITH scored AS (SELECT [model_name, clan_location] AS group_key, * FROM ($_usable_type_scores))
SELECT group_key[1] AS model_name, group_key[2] AS clan_location, n, accuracy, weighted_f1,
       majority_share, sum(n * accuracy) OVER model / sum(n) OVER model AS overall_accuracy
FROM ($_group_metrics)
WINDOW model AS (PARTITION BY group_key[1])

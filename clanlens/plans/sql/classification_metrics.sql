WITH scored AS (SELECT model_name AS group_key, * FROM ($_usable_type_scores))
SELECT group_key AS model_name, n, accuracy, weighted_f1, weighted_recall FROM ($_group_metrics)

SELECT model_name, label, prediction, count(*) AS n FROM ($_usable_type_scores) GROUP BY ALL

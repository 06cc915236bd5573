WITH latest AS (
    SELECT [task, model_name] AS group_key, *
    FROM (
        SELECT 'type' AS task, * FROM type_scores
        UNION ALL BY NAME
        SELECT 'trophies' AS task, * FROM trophy_scores
    )
    WHERE label IS NOT NULL AND isfinite(prediction)
    QUALIFY row_number() OVER (PARTITION BY task, model_name, clan_tag
                               ORDER BY scored_at DESC, score_id DESC) = 1
), scored AS (
    SELECT *
    FROM latest
    QUALIFY count(*) OVER (PARTITION BY task, clan_tag)
          = count(DISTINCT model_name) OVER (PARTITION BY task)
), figures AS (
    SELECT *
    FROM (SELECT DISTINCT group_key, task, model_name FROM latest)
    LEFT JOIN ($_group_metrics) USING (group_key)
    LEFT JOIN (
        SELECT group_key, sqrt(avg((prediction - label) ** 2)) AS rmse FROM scored GROUP BY ALL
    ) USING (group_key)
)
SELECT task, model_name, metric, coalesce(n, 0) AS n, value
FROM figures
     UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, weighted_f1, weighted_recall, rmse))
WHERE (task = 'trophies') = (metric = 'rmse')

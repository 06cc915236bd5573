WITH scored AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(scored_at))::DATE AS score_day,
           [model_name, score_day::VARCHAR] AS group_key
    FROM ($_usable_type_scores)
), cells AS (
    SELECT group_key, model_name, score_day, $_binary_cells FROM scored GROUP BY ALL
)
SELECT model_name, score_day, n, tn, fp, fn, tp, accuracy, weighted_f1
FROM cells JOIN ($_group_metrics) USING (group_key)

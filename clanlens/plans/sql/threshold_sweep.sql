SELECT model_name, threshold_pct, $_binary_cells,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS positive_f1
FROM (
    SELECT *, positive::INTEGER AS label, (score > threshold_pct / 100)::INTEGER AS prediction
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM ($_open_scores))
)
GROUP BY model_name, threshold_pct

-- The metrics of each group_key of the table "scored". Averaging over its rows weights each class.
SELECT group_key, count(*) AS n, avg((label = prediction)::INTEGER) AS accuracy,
       avg(2 * n_correct / (n_true + coalesce(n_predicted, 0))) AS weighted_f1,
       avg(n_correct / n_true) AS weighted_recall, max(n_true) / n AS majority_share
FROM scored
JOIN (
    SELECT group_key, label, count(*) AS n_true, count(*) FILTER (label = prediction) AS n_correct
    FROM scored
    GROUP BY ALL
) USING (group_key, label)
LEFT JOIN (
    SELECT group_key, prediction AS label, count(*) AS n_predicted FROM scored GROUP BY ALL
) USING (group_key, label)
GROUP BY group_key

WITH ranked AS (
    SELECT *,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(positive::INTEGER) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision
    FROM ($_open_scores)
    WINDOW rising AS (PARTITION BY model_name ORDER BY score)
)
SELECT model_name, count(*) FILTER (positive) AS n_positive, count(*) - n_positive AS n_negative,
       (avg(mid_rank) FILTER (positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS roc_auc,
       if(n_negative > 0, avg(precision) FILTER (positive), NULL) AS average_precision
FROM ranked
GROUP BY model_name

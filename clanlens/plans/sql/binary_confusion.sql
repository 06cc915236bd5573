SELECT model_name, $_binary_cells,
       count(*) FILTER (label IS NULL OR prediction IS NULL) AS n_unusable
FROM type_scores
GROUP BY model_name

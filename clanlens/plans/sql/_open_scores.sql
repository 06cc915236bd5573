SELECT model_name, label = 1 AS positive, probability[2] AS score
FROM type_scores
WHERE label IS NOT NULL AND isfinite(probability[2])

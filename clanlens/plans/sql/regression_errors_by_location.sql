SELECT model_name, clan_location, count(*) AS n, sqrt(avg((prediction - label) ** 2)) AS rmse,
       avg(abs(prediction - label)) AS mae, avg(prediction - label) AS bias,
       1 - rmse ** 2 / nullif(var_pop(label), 0) AS r2
FROM trophy_scores
WHERE label IS NOT NULL AND isfinite(prediction)
GROUP BY model_name, clan_location

SELECT model_name, count(residual) AS n, count(*) - n AS n_unusable,
       sqrt(avg(residual * residual)) AS rmse
FROM (SELECT *, if(isfinite(prediction), prediction - label, NULL) AS residual FROM trophy_scores)
GROUP BY model_name

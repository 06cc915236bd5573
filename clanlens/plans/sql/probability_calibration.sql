SELECT model_name, least(greatest(floor(score * 10), 0), 9)::INTEGER AS bin, count(*) AS n,
       avg(score) AS mean_score, avg(positive::INTEGER) AS positive_share,
       avg((score - positive::INTEGER) ** 2) AS brier
FROM ($_open_scores)
GROUP BY model_name, bin

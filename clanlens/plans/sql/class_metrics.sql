SELECT model_name, class,
       count(*) FILTER (label = class) AS n_true,
       count(*) FILTER (prediction = class) AS n_predicted,
       count(*) FILTER (label = prediction) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS precision,
       n_correct / nullif(n_true, 0) AS recall,
       2 * n_correct / (n_true + n_predicted) AS f1
FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM ($_usable_type_scores))
GROUP BY model_name, class

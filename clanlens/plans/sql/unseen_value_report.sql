WITH cells AS (
    SELECT row_id, column_name, value, split = 'test' AS is_test,
           bool_and(is_test) OVER (PARTITION BY column_name, value) AS unseen
    FROM ($_clean_split) UNPIVOT INCLUDE NULLS (value FOR column_name IN ($predictors))
), counts AS (
    SELECT column_name,
           count(DISTINCT [value]) FILTER (NOT unseen) AS n_train_values,
           count(DISTINCT [value]) FILTER (unseen) AS n_unseen_values,
           count(*) FILTER (unseen) AS n_unseen_rows
    FROM cells
    GROUP BY column_name
    UNION ALL
    SELECT 'any', NULL, NULL, count(DISTINCT row_id) FROM cells WHERE unseen
)
SELECT *, n_unseen_rows / (SELECT nullif(count(DISTINCT row_id), 0) FROM cells WHERE is_test)
              AS unseen_share
FROM counts

WITH labeled AS (
    SELECT *, $_split_columns, (clan_type = 'open')::INTEGER AS label
    FROM clans
    WHERE clan_type IS NOT NULL
), cells AS (
    SELECT column_name, value, split, label,
           avg(if(split = 'train', label, NULL)) OVER (PARTITION BY column_name, value) AS own,
           avg(if(split = 'train', label, NULL)) OVER () AS overall
    FROM labeled UNPIVOT INCLUDE NULLS (value FOR column_name IN ($export_columns))
)
SELECT column_name, count(DISTINCT [value]) FILTER (split = 'train') AS n_values,
       avg((label = (coalesce(nullif(own, 0.5), overall, 0) > 0.5)::INTEGER)::INTEGER)
           FILTER (split = 'test') AS test_accuracy,
       test_accuracy >= 0.99 AS leaks
FROM cells
GROUP BY column_name

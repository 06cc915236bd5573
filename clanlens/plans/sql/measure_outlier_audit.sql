WITH fences AS (
    SELECT column_name, sorted[(len(sorted) + 3) // 4] AS low,
           sorted[(3 * len(sorted) + 3) // 4] AS high,
           low - 3 * (high - low) AS low_fence, high + 3 * (high - low) AS high_fence
    FROM (
        SELECT column_name, list(value::BIGINT ORDER BY value) FILTER (value IS NOT NULL) AS sorted
        FROM ($_measure_values)
        GROUP BY column_name
    )
)
SELECT column_name, low_fence, high_fence, count(*) FILTER (value < 0) AS n_negative,
       count(*) FILTER (value < low_fence) AS n_below,
       count(*) FILTER (value > high_fence) AS n_above, avg(value) AS mean,
       avg(value) FILTER (value BETWEEN low_fence AND high_fence) AS mean_within
FROM ($_measure_values) JOIN fences USING (column_name)
GROUP BY ALL

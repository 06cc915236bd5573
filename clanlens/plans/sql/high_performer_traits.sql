WITH scores AS (
    SELECT * FROM ($clean_clans) UNPIVOT INCLUDE NULLS (score FOR target IN ($targets))
), cutoffs AS (
    SELECT target, list(score ORDER BY score)[(9 * count(*) + 9) // 10] AS cutoff
    FROM scores
    GROUP BY target
)
SELECT target, trait, cutoff, count(*) FILTER (high) AS n_high,
       avg(value) FILTER (high) AS mean_high, avg(value) FILTER (NOT high) AS mean_rest,
       (mean_high - mean_rest) / nullif(stddev_samp(value), 0) AS effect
FROM (SELECT *, coalesce(score >= cutoff, false) AS high FROM scores JOIN cutoffs USING (target))
     UNPIVOT INCLUDE NULLS (value FOR trait IN ($traits))
GROUP BY target, trait, cutoff

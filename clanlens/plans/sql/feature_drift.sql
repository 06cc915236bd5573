WITH sides AS (
    SELECT column_name, value, true AS is_old
    FROM ($typed_clans) UNPIVOT INCLUDE NULLS (value FOR column_name IN ($traits))
    UNION ALL
    SELECT column_name, value, false
    FROM ($_latest_updates) UNPIVOT (value FOR column_name IN ($traits))
), cuts AS (
    SELECT column_name,
           list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (
        SELECT column_name,
               list(value ORDER BY value) FILTER (is_old AND value IS NOT NULL) AS sorted
        FROM sides
        GROUP BY column_name
    )
), binned AS (
    SELECT column_name, is_old, len([cut FOR cut IN cuts IF cut < value]) AS bin
    FROM sides JOIN cuts USING (column_name)
    WHERE value IS NOT NULL
), counts AS (
    SELECT column_name, count(*) FILTER (is_old) AS olds, count(*) FILTER (NOT is_old) AS news
    FROM (SELECT column_name, unnest(range(len(cuts) + 1)) AS bin FROM cuts)
    LEFT JOIN binned USING (column_name, bin)
    GROUP BY column_name, bin
), shares AS (
    SELECT *, (olds + 0.5) / sum(olds + 0.5) OVER (PARTITION BY column_name) AS old_share,
           (news + 0.5) / sum(news + 0.5) OVER (PARTITION BY column_name) AS new_share
    FROM counts
)
SELECT column_name, sum(olds)::BIGINT AS n_old, sum(news)::BIGINT AS n_new,
       count(*)::INTEGER AS n_bins,
       if(n_old > 0 AND n_new > 0, sum((new_share - old_share) * ln(new_share / old_share)), NULL)
           AS drift
FROM shares
GROUP BY column_name

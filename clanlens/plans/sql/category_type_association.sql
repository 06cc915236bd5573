WITH cells AS (
    SELECT column_name, count(*) AS size, count(*) FILTER (is_open) AS opens,
           size * sum(opens) OVER category / sum(size) OVER category AS expected
    FROM (SELECT *, clan_type = 'open' AS is_open FROM clans WHERE clan_type IS NOT NULL)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN ($categories))
    WHERE column_name <> 'clan_type'
    GROUP BY column_name, value
    WINDOW category AS (PARTITION BY column_name)
)
SELECT column_name, sum(size)::BIGINT AS n, count(*) - 1 AS freedom,
       sum((opens - expected) ** 2 * (1 / nullif(expected, 0) + 1 / nullif(size - expected, 0)))
           AS chi_square,
       sqrt(chi_square / n) AS cramers_v
FROM cells
GROUP BY column_name

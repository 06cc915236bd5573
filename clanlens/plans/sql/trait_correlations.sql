WITH firsts AS (
    SELECT [$measures] AS measures, unnest(range(1, 18)) AS a FROM ($typed_clans)
), pairs AS (
    SELECT measures, a, unnest(range(a + 1, 18)) AS b FROM firsts
)
SELECT $measures_names[a] AS column_a, $measures_names[b] AS column_b,
       regr_count(measures[a], measures[b])::BIGINT AS n,
       nullif(corr(measures[a], measures[b]), 'nan') AS correlation
FROM pairs
GROUP BY a, b

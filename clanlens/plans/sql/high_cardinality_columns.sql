SELECT column_name, count(DISTINCT [value]) AS n_distinct, n_distinct > 10000 AS is_high
FROM ($clean_clans) UNPIVOT INCLUDE NULLS (value FOR column_name IN ($flags, $measures))
GROUP BY column_name

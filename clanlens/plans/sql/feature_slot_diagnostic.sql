WITH clean AS (
    SELECT $_filled_columns FROM (SELECT true AS teaches, $_typed_columns FROM ($csv_scan))
), plain AS (
    SELECT list_position($predictors_names, name) - 1 AS slot, name AS feature_name,
           count(DISTINCT value) AS n_distinct, max(value) AS max_value
    FROM clean UNPIVOT (value FOR name IN ($predictors))
    GROUP BY name
)
SELECT *, false AS too_many FROM plain
UNION ALL
SELECT slot + 16, feature_name || '_index', n_distinct, (n_distinct - 1)::INTEGER,
       n_distinct > 10000
FROM plain

WITH pairs AS (
    SELECT unnest($measures_names) AS column_name, unnest(texts) AS text,
           unnest([$measures]) AS value
    FROM (SELECT [$measures] AS texts, $_typed_measures FROM clans)
), counted AS (
    SELECT *, regexp_matches(text, '\.[0-9]*[1-9]') AS cut,
           count(*) OVER (PARTITION BY column_name, text) AS n
    FROM pairs
)
SELECT column_name,
       count(*) - count(text) AS n_null,
       count(text) - count(value) AS n_unreadable,
       count(value) FILTER (cut) AS n_truncated,
       count(value) FILTER (NOT cut) AS n_exact,
       any_value(text ORDER BY n DESC, text) FILTER (value IS NULL) AS top_unreadable
FROM counted
GROUP BY column_name

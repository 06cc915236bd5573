SELECT file_name, count(*) AS n_records,
       count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'no_tag') AS n_no_tag,
       count(*) FILTER (outcome = 'loaded') AS n_loaded,
       sum(if(outcome = 'loaded', n_texts - list_count([$measures]), 0))::BIGINT AS n_bad_cells
FROM (
    SELECT file_name, outcome, list_count([$measures]) AS n_texts, $_typed_measures
    FROM ($_csv_records)
)
GROUP BY file_name

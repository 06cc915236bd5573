SELECT clan_tag, len(copies) AS n_rows, list_unique(copies)::BIGINT AS n_versions,
       coalesce(array_to_string(
           [name FOR name, i IN $export_columns_names
            IF list_unique([[fields[i]] FOR fields IN copies]) > 1], ','), '') AS differing_columns
FROM (SELECT clan_tag, list([$export_columns]) AS copies FROM clans GROUP BY clan_tag)
WHERE clan_tag IS NOT NULL AND len(copies) > 1

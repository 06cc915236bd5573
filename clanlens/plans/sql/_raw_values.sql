SELECT * FROM clans UNPIVOT INCLUDE NULLS (value FOR column_name IN ($export_columns))

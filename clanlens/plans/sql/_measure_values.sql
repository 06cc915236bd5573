SELECT * FROM ($typed_clans) UNPIVOT INCLUDE NULLS (value FOR column_name IN ($measures))

coalesce(COLUMNS($flags_names),
         (avg(CASE WHEN teaches THEN COLUMNS($flags_names) END) OVER () > 0.5)::INTEGER),
coalesce(COLUMNS($measures_names),
         trunc(avg(CASE WHEN teaches THEN COLUMNS($measures_names) END) OVER ())::INTEGER)

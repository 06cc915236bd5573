SELECT update_id,
       coalesce(COLUMNS($traits_names), trunc(avg(COLUMNS($traits_names)) OVER ())::INTEGER),
       coalesce(if(isfinite(COLUMNS($targets_names)), COLUMNS($targets_names), NULL),
                avg(if(isfinite(COLUMNS($targets_names)), COLUMNS($targets_names), NULL)) OVER (),
                COLUMNS($targets_names))
FROM clan_updates

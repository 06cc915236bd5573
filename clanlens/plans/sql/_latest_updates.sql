SELECT *
FROM clan_updates
QUALIFY row_number() OVER (PARTITION BY clan_tag ORDER BY fetched_at DESC, update_id DESC) = 1

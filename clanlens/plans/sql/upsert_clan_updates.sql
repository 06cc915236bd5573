SELECT clan_tag, update_id, $flags, $measures
FROM ($_typed_updates)
QUALIFY row_number() OVER (PARTITION BY clan_tag ORDER BY fetched_at DESC, update_id DESC) = 1
UNION ALL
SELECT clan_tag, NULL, $flags, $measures
FROM ($typed_clans) ANTI JOIN clan_updates USING (clan_tag)

SELECT * FROM ($typed_clans) WHERE COLUMNS(* EXCLUDE (clan_tag)) IS NOT NULL

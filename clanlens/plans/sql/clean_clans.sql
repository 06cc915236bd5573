SELECT clan_tag, $_filled_columns FROM (SELECT *, true AS teaches FROM ($typed_clans))

SELECT clan_tag, $_split_columns FROM clans

SELECT clan_tag, $_typed_columns FROM clans

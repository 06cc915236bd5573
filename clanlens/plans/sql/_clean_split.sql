SELECT row_number() OVER () AS row_id, clan_tag, split, fold, $_filled_columns
FROM (SELECT *, $_split_columns, split = 'train' AS teaches FROM ($typed_clans))

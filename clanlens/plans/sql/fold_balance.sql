SELECT scope, count(split) AS n_rows, count(DISTINCT clan_tag) AS n_tags,
       avg(clan_type) AS open_share, avg(mean_member_trophies) AS avg_trophies
FROM unnest(['fold0', 'fold1', 'fold2', 'fold3', 'fold4', 'test']) AS scopes(scope)
LEFT JOIN (SELECT *, $_split_columns FROM ($typed_clans)) ON scope = coalesce('fold' || fold, split)
GROUP BY scope

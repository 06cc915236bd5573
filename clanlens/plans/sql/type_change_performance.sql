SELECT types[1] AS first_type, types[-1] AS last_type, count(*) AS n_clans,
       avg(trophies[-1] - trophies[1]) AS avg_trophy_change
FROM (
    SELECT list(clan_type ORDER BY fetched_at, update_id) AS types,
           list(mean_member_trophies ORDER BY fetched_at, update_id) AS trophies
    FROM (SELECT DISTINCT * FROM clan_updates)
    WHERE clan_type IN ('open', 'inviteOnly', 'closed') AND isfinite(mean_member_trophies)
    GROUP BY clan_tag
    HAVING count(*) > 1
)
GROUP BY ALL

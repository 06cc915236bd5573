SELECT file_name,
       CASE WHEN regexp_full_match(coalesce(csv_text, ''), ' *') OR f[1] = 'clan_tag' THEN 'skipped'
            WHEN len(f) <> 27 THEN 'malformed'
            WHEN f[1] IS NULL THEN 'no_tag'
            ELSE 'loaded' END AS outcome,
       f[1] AS clan_tag, f[2] AS clan_name, f[3] AS clan_description, f[4] AS clan_badge_url,
       f[5] AS war_frequency, f[6] AS clan_war_league, f[7] AS capital_league,
       f[8] AS clan_location, f[9] AS clan_type, f[10] AS isfamilyfriendly, f[11] AS clan_level,
       f[12] AS clan_points, f[13] AS clan_builder_base_points, f[14] AS clan_versus_points,
       f[15] AS required_trophies, f[16] AS war_win_streak, f[17] AS war_wins, f[18] AS war_ties,
       f[19] AS war_losses, f[20] AS num_members, f[21] AS required_builder_base_trophies,
       f[22] AS required_versus_trophies, f[23] AS required_townhall_level,
       f[24] AS clan_capital_hall_level, f[25] AS clan_capital_points, f[26] AS mean_member_level,
       f[27] AS mean_member_trophies
FROM (
    SELECT *,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM clan_csv
)

WITH known AS (
    SELECT war_frequency, clan_war_league, capital_league, clan_location,
           clan_level::VARCHAR AS clan_level,
           required_townhall_level::VARCHAR AS required_townhall_level
    FROM (SELECT $categories, $_typed_measures FROM clans)
), ranks AS (
    SELECT name, value,
           row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value)::INTEGER - 1 AS rank
    FROM known UNPIVOT (value FOR name IN (COLUMNS(*)))
    GROUP BY name, value
)
SELECT update_id, a.rank AS war_frequency_index, b.rank AS clan_war_league_index,
       c.rank AS capital_league_index, d.rank AS clan_location_index, e.rank AS clan_level_index,
       f.rank AS required_townhall_level_index
FROM clan_updates
JOIN ranks a ON a.name = 'war_frequency' AND a.value = war_frequency
JOIN ranks b ON b.name = 'clan_war_league' AND b.value = clan_war_league
JOIN ranks c ON c.name = 'capital_league' AND c.value = capital_league
JOIN ranks d ON d.name = 'clan_location' AND d.value = clan_location
JOIN ranks e ON e.name = 'clan_level' AND e.value = clan_level::VARCHAR
JOIN ranks f ON f.name = 'required_townhall_level' AND f.value = required_townhall_level::VARCHAR

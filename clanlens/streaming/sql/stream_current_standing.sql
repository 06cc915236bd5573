SELECT clan_location, clan_type, count(*) AS n_clans, $_performance_means
FROM ($_latest_updates)
GROUP BY clan_location, clan_type

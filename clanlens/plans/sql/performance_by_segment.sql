SELECT concat_ws(',', if(grouping(clan_type) = 0, 'clan_type', NULL),
                      if(grouping(war_frequency) = 0, 'war_frequency', NULL),
                      if(grouping(clan_location) = 0, 'clan_location', NULL)) AS grouped_by,
       clan_type, war_frequency, clan_location, count(*) AS n,
       avg(mean_member_level) AS avg_member_level,
       avg(mean_member_trophies) AS avg_member_trophies,
       median(mean_member_trophies::DOUBLE) AS median_member_trophies
FROM (SELECT $categories, $_typed_measures FROM clans)
GROUP BY CUBE (clan_type, war_frequency, clan_location)

SELECT clan_type, count(*) AS n, avg(mean_member_trophies) AS avg_member_trophies,
       avg(mean_member_level) AS avg_member_level
FROM ($_clean_split)
WHERE split = 'train'
GROUP BY clan_type

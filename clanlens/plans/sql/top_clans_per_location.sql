SELECT clan_location,
       row_number() OVER (PARTITION BY clan_location
                          ORDER BY max(mean_member_trophies) DESC, clan_tag)::INTEGER AS place,
       clan_tag, max(mean_member_trophies) AS mean_member_trophies
FROM (SELECT clan_tag, clan_location, $_typed_measures FROM clans)
WHERE clan_location IS NOT NULL AND clan_tag IS NOT NULL AND mean_member_trophies IS NOT NULL
GROUP BY clan_location, clan_tag
QUALIFY place <= 10

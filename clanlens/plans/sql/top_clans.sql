SELECT row_number() OVER (ORDER BY clan_points DESC NULLS LAST, clan_tag NULLS LAST,
                                   clan_name NULLS LAST)::INTEGER AS place,
       clan_tag, clan_name, clan_points
FROM (SELECT clan_tag, clan_name, $_typed_measures FROM clans)
QUALIFY place <= 10

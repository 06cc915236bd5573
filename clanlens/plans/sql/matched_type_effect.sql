WITH typed AS (
    SELECT clan_type, clan_location, (isfamilyfriendly = 'True')::INTEGER AS isfamilyfriendly,
           $_typed_measures
    FROM clans
), usable AS (
    FROM (UNPIVOT typed ON $targets INTO NAME target VALUE outcome)
    WHERE clan_level IS NOT NULL AND num_members IS NOT NULL
), peers AS (
    SELECT target, clan_level, num_members, isfamilyfriendly, clan_location, avg(outcome) AS mean
    FROM usable WHERE clan_type = 'open' GROUP BY ALL
), compared AS (
    SELECT u.clan_type, u.target, u.outcome, p.mean AS peer_mean
    FROM usable u LEFT JOIN peers p
      ON u.target = p.target AND u.clan_level = p.clan_level AND u.num_members = p.num_members
     AND u.isfamilyfriendly IS NOT DISTINCT FROM p.isfamilyfriendly
     AND u.clan_location IS NOT DISTINCT FROM p.clan_location
), all_open AS (
    SELECT target, avg(outcome) AS open_mean FROM usable WHERE clan_type = 'open' GROUP BY target
)
SELECT clan_type, target, count(outcome) AS n, count(peer_mean) AS n_matched,
       avg(outcome) - any_value(open_mean) AS raw_gap, avg(outcome - peer_mean) AS matched_gap
FROM (
    SELECT clan_type, unnest($targets_names) AS target
    FROM (VALUES ('inviteOnly'), ('closed')) types(clan_type)
)
LEFT JOIN compared USING (clan_type, target)
LEFT JOIN all_open USING (target)
GROUP BY clan_type, target

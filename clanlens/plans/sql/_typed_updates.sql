SELECT DISTINCT update_id, fetched_at, clan_tag,
       (clan_type = 'open')::INTEGER AS clan_type,
       isfamilyfriendly::INTEGER AS isfamilyfriendly,
       try_cast(trunc(COLUMNS($measures_names)) AS INTEGER)
FROM clan_updates

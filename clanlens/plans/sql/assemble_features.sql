SELECT *
FROM (SELECT update_id, [isfamilyfriendly::DOUBLE, $measures] AS features FROM clan_updates)
WHERE len([value FOR value IN features IF NOT isnan(value)]) = len(features)

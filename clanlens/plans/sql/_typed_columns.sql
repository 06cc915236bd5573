(clan_type = 'open')::INTEGER AS clan_type,
(isfamilyfriendly = 'True')::INTEGER AS isfamilyfriendly,
$_typed_measures

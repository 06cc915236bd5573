WITH together AS (
    SELECT true AS teaches, * FROM ($typed_clans)
    UNION ALL BY NAME
    SELECT false AS teaches, * FROM ($_typed_updates)
), filled AS (
    SELECT update_id, clan_tag, list_count([$flags, $measures]) AS n_before, $_filled_columns
    FROM together
)
SELECT * EXCLUDE (n_before), (list_count([$flags, $measures]) - n_before)::INTEGER AS n_filled
FROM filled
WHERE update_id IS NOT NULL

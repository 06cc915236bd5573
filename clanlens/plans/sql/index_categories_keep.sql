WITH ranks AS (
    SELECT name, value,
           row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value::VARCHAR) - 1 AS rank
    FROM ($typed_clans) UNPIVOT (value FOR name IN ($traits))
    GROUP BY name, value
), sizes AS (
    SELECT name, count(*) AS size FROM ranks GROUP BY name
), indexed AS (
    SELECT row_id, update_id, name, coalesce(rank, size, 0)::INTEGER AS rank
    FROM (SELECT row_number() OVER () AS row_id, * FROM clan_updates)
         UNPIVOT INCLUDE NULLS (value FOR name IN ($traits))
    LEFT JOIN ranks USING (name, value)
    LEFT JOIN sizes USING (name)
)
SELECT * EXCLUDE (row_id) FROM indexed PIVOT (min(rank) AS index FOR name IN ($traits))

SELECT fetch_day - back AS window_start, (clan_type = 'open')::INTEGER AS is_open, count(*) AS n,
       $_performance_means
FROM (SELECT *, unnest(range(7))::INTEGER AS back FROM ($_daily_updates))
WHERE clan_type IS NOT NULL
GROUP BY window_start, is_open

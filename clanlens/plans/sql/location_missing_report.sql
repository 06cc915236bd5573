WITH counts AS (SELECT count(*) AS total, count(clan_location) AS present FROM ($csv_scan))
SELECT bucket, n, (2000 * n + total) // nullif(2 * total, 0) / 10 AS pct
FROM (
    SELECT 'Missing value' AS bucket, total - present AS n, total FROM counts
    UNION ALL
    SELECT 'Non-missing value', present, total FROM counts
)

avg(mean_member_trophies) FILTER (isfinite(mean_member_trophies)) AS avg_member_trophies,
avg(mean_member_level) FILTER (isfinite(mean_member_level)) AS avg_member_level

SELECT DISTINCT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, * FROM clan_updates

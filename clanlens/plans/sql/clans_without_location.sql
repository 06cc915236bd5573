SELECT * FROM clans WHERE clan_location IS NULL

-- The season tables as stored.
SELECT * FROM season_standings

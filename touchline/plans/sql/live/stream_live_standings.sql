SELECT * FROM current_standings

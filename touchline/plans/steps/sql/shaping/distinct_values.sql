SELECT DISTINCT competition, season, home_team FROM games

SELECT competition, season, team, max_points FROM standings

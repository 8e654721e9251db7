SELECT competition, season, team, win_rate FROM standings

SELECT competition, season, team, f5, f4, f3, f2, f1 FROM standings

SELECT competition, season, team, form FROM standings

SELECT competition, season, team, clean_sheets FROM standings

SELECT competition, season, team, form_points / 15 AS form_rate FROM standings

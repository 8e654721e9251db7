SELECT competition, season, team, home_points_pg, away_points_pg FROM standings

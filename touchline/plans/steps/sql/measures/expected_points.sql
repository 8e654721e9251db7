SELECT competition, season, team, expected_points FROM standings

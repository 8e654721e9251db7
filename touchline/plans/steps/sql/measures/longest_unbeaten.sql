SELECT competition, season, team, longest_unbeaten FROM standings

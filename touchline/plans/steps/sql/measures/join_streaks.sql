SELECT competition, season, team, points, longest_unbeaten, games_since_loss FROM standings

SELECT competition, season, team, played, longest_unbeaten, games_since_loss FROM standings

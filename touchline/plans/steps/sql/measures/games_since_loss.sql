SELECT competition, season, team, games_since_loss FROM standings

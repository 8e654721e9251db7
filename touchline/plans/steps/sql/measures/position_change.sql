SELECT competition, season, team, position_change FROM movement

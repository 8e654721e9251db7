SELECT match_id, home_team, away_team FROM matches

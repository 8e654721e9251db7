SELECT kickoff, match_id, home_team, away_team FROM listing ORDER BY kickoff, match_id

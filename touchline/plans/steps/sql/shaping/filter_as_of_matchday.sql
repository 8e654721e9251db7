SELECT competition, season, match_id, kickoff, status, matchday, home_team, away_team, home_goals, away_goals
FROM games
WHERE matchday <= 3

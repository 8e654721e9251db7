SELECT competition, season, match_id, kickoff, status, matchday, home_team, away_team, home_goals, away_goals
FROM listing
WHERE competition = 'OPEN' AND season = 2022

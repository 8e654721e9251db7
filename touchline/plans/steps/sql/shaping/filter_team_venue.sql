SELECT competition, season, team, match_id, opponent, goals_for, goals_against
FROM team_games SEMI JOIN focus_teams USING (competition, team)
WHERE venue = 'H'

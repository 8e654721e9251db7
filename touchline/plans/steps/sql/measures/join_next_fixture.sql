SELECT competition, season, team, s.points, label AS next_opponent
FROM standings s LEFT JOIN (FROM team_fixtures WHERE fixture_no = 1) USING (competition, season, team)

SELECT competition, season, team, match_id, kickoff, matchday, venue, opponent, label
FROM team_fixtures
WHERE fixture_no = 1

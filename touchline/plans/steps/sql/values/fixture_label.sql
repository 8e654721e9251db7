SELECT match_id, team, label FROM team_fixtures

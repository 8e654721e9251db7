SELECT league_id, league_season, fixture_id, teams_home_name, teams_away_name, goals_home, goals_away
FROM fixture_elements

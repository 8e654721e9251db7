SELECT division AS competition, season, match_date, home_team, away_team, fthg AS home_goals, ftag AS away_goals
FROM sheet_rows

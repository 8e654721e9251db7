SELECT match_date, referee, home_team, away_team, fthg, ftag FROM typed_lines ORDER BY ALL

SELECT match_no, match_date, match_time, division, home_team, away_team, fthg, ftag FROM numbered_lines

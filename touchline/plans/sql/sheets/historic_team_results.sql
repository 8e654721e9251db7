SELECT match_no, coalesce(division_name, division) AS division, match_date, match_time,
       year(match_date - INTERVAL 7 MONTHS)::INT AS season, venue, team, opponent, goals AS goals_scored,
       goals_opp AS goals_conceded, result, points
FROM line_sides LEFT JOIN division_names USING (division)

SELECT competition, season, COLUMNS(* EXCLUDE (competition, season))::VARCHAR AS '\0'
FROM (
    SELECT competition, season, position, coalesce(logo, '-') AS logo, team, played, won, drawn, lost, goals_for,
           goals_against, goal_diff, points
    FROM standings LEFT JOIN logos USING (team)
)

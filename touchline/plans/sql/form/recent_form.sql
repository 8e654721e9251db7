SELECT competition, season, team, form, reverse(form) AS form_latest_first, f5, f4, f3, f2, f1, form_points,
       form_points / 15 AS form_rate,
       row_number() OVER (PARTITION BY competition, season ORDER BY form_points DESC, form_goal_diff DESC, team)::INT
           AS form_position
FROM standings

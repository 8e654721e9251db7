SELECT competition, season, team, latest_matchday, position, previous_points, previous_goal_diff, previous_position,
       position_change
FROM movement
JOIN (SELECT competition, season, max(matchday) AS latest_matchday FROM games GROUP BY ALL) USING (competition, season)

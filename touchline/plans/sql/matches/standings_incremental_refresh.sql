SELECT competition, season, team, c.played, c.goals_for - c.goals_against AS goal_diff, c.points, c.position,
       t.points AS points_before,
       EXISTS (
           FROM versions v
           WHERE v.competition = c.competition AND v.season = c.season
             AND v.match_id IN (SELECT match_id FROM match_updates)
       ) AS refreshed
FROM current_standings c LEFT JOIN team_totals t USING (competition, season, team)

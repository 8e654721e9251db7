WITH mini AS (
    SELECT g.competition, g.season, g.team, sum(if(t.points = o.points, g.points, 0))::BIGINT AS mini_points,
           sum(if(t.points = o.points, g.margin, 0))::BIGINT AS mini_goal_diff
    FROM team_games g
    JOIN team_totals t USING (competition, season, team)
    JOIN team_totals o ON o.competition = g.competition AND o.season = g.season AND o.team = g.opponent
    GROUP BY ALL
)
SELECT competition, season, team, points, goal_diff,
       count(*) OVER (PARTITION BY competition, season, points) AS level_teams, mini_points, mini_goal_diff,
       row_number() OVER (
           PARTITION BY competition, season
           ORDER BY points DESC, mini_points DESC, mini_goal_diff DESC, goal_diff DESC, goals_for DESC, team
       )::INT AS position
FROM team_totals JOIN mini USING (competition, season, team)

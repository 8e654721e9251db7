SELECT *,
       row_number() OVER (PARTITION BY competition, season ORDER BY points DESC, goal_diff DESC, team)::INT AS position,
       row_number() OVER (PARTITION BY competition, season ORDER BY points_earned DESC, goal_diff DESC, team)::INT
           AS position_earned
FROM (
    SELECT * EXCLUDE (taken), coalesce(taken, 0) AS points_deducted, points_earned - points_deducted AS points
    FROM (
        SELECT competition, season, team, count(*) AS played, count(*) FILTER (margin > 0) AS won,
               count(*) FILTER (margin = 0) AS drawn, count(*) FILTER (margin < 0) AS lost,
               count(*) FILTER (status = 'AWARDED') AS awarded, sum(goals_for)::BIGINT AS goals_for,
               sum(goals_against)::BIGINT AS goals_against, sum(margin)::BIGINT AS goal_diff,
               sum(points)::BIGINT AS points_earned
        FROM sides
        WHERE status IN ('FINISHED', 'AWARDED') AND team <> opponent AND margin IS NOT NULL AND kickoff < '2023-02-11'
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT competition, season, coalesce(a.team, d.team) AS team, sum(points)::BIGINT AS taken
        FROM points_deductions d LEFT JOIN team_aliases a ON a.alias_name = d.team
        WHERE effective_date <= '2023-02-10'
        GROUP BY ALL
    ) USING (competition, season, team)
)

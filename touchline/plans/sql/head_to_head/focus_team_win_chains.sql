WITH RECURSIVE reached (competition, season, team, chain_length, beaten_by) USING KEY (competition, season, team) AS (
    SELECT competition, season, team, 0, NULL::VARCHAR FROM team_totals SEMI JOIN focus_teams USING (competition, team)
    UNION ALL
    SELECT competition, season, g.opponent, r.chain_length + 1, min(g.team)
    FROM reached r JOIN team_games g USING (competition, season, team)
    WHERE g.margin > 0 AND NOT EXISTS (
        FROM recurring.reached k WHERE k.competition = g.competition AND k.season = g.season AND k.team = g.opponent
    )
    GROUP BY ALL
)
SELECT competition, season, team, chain_length, beaten_by
FROM (FROM team_totals SEMI JOIN reached USING (competition, season))
LEFT JOIN reached USING (competition, season, team)

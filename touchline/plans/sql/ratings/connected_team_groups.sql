WITH RECURSIVE labels (team, group_name) USING KEY (team) AS (
    SELECT DISTINCT team, team FROM team_games
    UNION ALL
    SELECT g.opponent, min(l.group_name)
    FROM labels l
    JOIN (SELECT DISTINCT team, opponent FROM team_games) g USING (team)
    JOIN recurring.labels k ON k.team = g.opponent AND l.group_name < k.group_name
    GROUP BY ALL
)
SELECT team, group_name, group_teams, group_games
FROM labels
JOIN (
    SELECT group_name, count(DISTINCT team) AS group_teams, count(DISTINCT match_id) AS group_games
    FROM labels JOIN team_games USING (team)
    GROUP BY ALL
) USING (group_name)

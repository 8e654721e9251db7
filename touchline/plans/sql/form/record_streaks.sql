WITH kinds AS (
    SELECT team, match_id, row_number() OVER (PARTITION BY team ORDER BY kickoff, match_id) AS n,
           count(*) OVER (PARTITION BY team) AS played,
           unnest(['winning', 'unbeaten', 'winless', 'losing', 'clean_sheet']) AS kind,
           unnest([margin > 0, margin >= 0, margin <= 0, margin < 0, goals_against = 0]) AS holds
    FROM team_games
)
SELECT team, kind, count(*) AS games, arg_min(match_id, n) AS first_match_id, arg_max(match_id, n) AS last_match_id,
       max(n) = max(played) AS ongoing
FROM (SELECT *, n - row_number() OVER (PARTITION BY team, kind ORDER BY n) AS island FROM kinds WHERE holds)
GROUP BY team, kind, island
QUALIFY row_number() OVER (PARTITION BY team, kind ORDER BY count(*) DESC, island) = 1

WITH feed AS (
    SELECT competition, season, kickoff::DATE AS match_date, home_team, away_team,
           array_to_string(min([home_goals, away_goals]), '-') AS feed_score
    FROM matches
    WHERE status = 'FINISHED' AND home_team || away_team || home_goals || away_goals IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
), sheet AS (
    SELECT division AS competition, season, day AS match_date, coalesce(h.team, home_team) AS home_team,
           coalesce(a.team, away_team) AS away_team, array_to_string(min([fthg, ftag]), '-') AS sheet_score
    FROM sheet_rows
    JOIN day_first_dates ON written = match_date
    LEFT JOIN team_aliases h ON h.alias_name = home_team
    LEFT JOIN team_aliases a ON a.alias_name = away_team
    WHERE home_team || away_team || fthg || ftag || day IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
)
SELECT competition, season, match_date, home_team, away_team,
       CASE WHEN sheet_score IS NULL THEN 'feed_only' WHEN feed_score IS NULL THEN 'sheet_only'
            ELSE 'score_differs' END AS verdict,
       feed_score, sheet_score
FROM (FROM feed FULL JOIN sheet USING (competition, season, match_date, home_team, away_team))
SEMI JOIN (SELECT competition, season FROM league_matches INTERSECT SELECT division, season FROM sheet_rows)
    USING (competition, season)
WHERE feed_score IS DISTINCT FROM sheet_score

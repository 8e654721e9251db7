WITH listed AS (
    SELECT competition, season, match_id, age, first(home_goals ORDER BY element_no) AS home_goals,
           first(away_goals ORDER BY element_no) AS away_goals
    FROM match_elements
    JOIN result_lists USING (payload_id, competition, season)
    SEMI JOIN (FROM result_lists WHERE age = 2) USING (competition, season)
    WHERE match_id IS NOT NULL
    GROUP BY ALL
)
SELECT competition, season, match_id,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'rescored' END AS change,
       o.home_goals AS old_home_goals, o.away_goals AS old_away_goals,
       n.home_goals AS new_home_goals, n.away_goals AS new_away_goals
FROM (FROM listed WHERE age = 2) o FULL JOIN (FROM listed WHERE age = 1) n USING (competition, season, match_id)
WHERE change <> 'rescored' OR o.home_goals IS DISTINCT FROM n.home_goals OR o.away_goals IS DISTINCT FROM n.away_goals

SELECT CASE WHEN competition IS NULL THEN if(season IS NULL, 'all', 'season')
            ELSE if(season IS NULL, 'competition', 'league') END AS level,
       competition, season, count(*) // 2 AS games, count(*) FILTER (venue = 'H' AND margin > 0) AS home_wins,
       count(*) FILTER (venue = 'H' AND margin = 0) AS draws, count(*) FILTER (venue = 'A' AND margin > 0) AS away_wins,
       2 * avg(goals_for) AS goals_pg, sum(points) FILTER (venue = 'H') / sum(points) AS home_points_share
FROM sides
WHERE status = 'FINISHED' AND result IS NOT NULL
GROUP BY CUBE (competition, season)
HAVING count(*) > 0

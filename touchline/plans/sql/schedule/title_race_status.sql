WITH teams AS (
    SELECT competition, season, team, sum(if(status = 'FINISHED', points, 0))::BIGINT AS earned,
           count(*) FILTER (status <> 'FINISHED') AS remaining, earned + 3 * remaining AS max_points
    FROM sides
    WHERE team <> opponent AND status NOT IN ('CANCELLED', 'AWARDED') AND (status <> 'FINISHED' OR result IS NOT NULL)
    GROUP BY competition, season, team
)
SELECT competition, season, t.team, t.earned AS points, t.remaining, t.max_points,
       (1 + count(*) FILTER (o.team <> t.team AND o.earned > t.max_points))::INT AS best_place,
       (1 + count(*) FILTER (o.team <> t.team AND o.max_points >= t.earned))::INT AS worst_place,
       CASE WHEN worst_place = 1 THEN 'won' WHEN best_place > 1 THEN 'lost' ELSE 'open' END AS title
FROM teams t JOIN teams o USING (competition, season)
GROUP BY competition, season, t.team, t.earned, t.remaining, t.max_points

WITH divisions AS (
    SELECT team, season, competition, points_pg, try_cast(right(competition, 1) AS INT) AS tier
    FROM standings
    QUALIFY row_number() OVER (PARTITION BY team, season ORDER BY played DESC, competition) = 1
)
SELECT n.team, n.season, o.competition AS from_competition, n.competition AS to_competition,
       CASE WHEN n.tier < o.tier THEN 'promoted' WHEN n.tier > o.tier THEN 'relegated' ELSE 'moved' END AS direction,
       o.points_pg AS points_pg_before, n.points_pg AS points_pg_after
FROM divisions n JOIN divisions o ON o.team = n.team AND o.season = n.season - 1 AND o.competition <> n.competition

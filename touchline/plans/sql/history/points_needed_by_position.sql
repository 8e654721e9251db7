SELECT league_size, position, count(*) AS leagues, min(points_pg) AS lowest, quantile_cont(points_pg, 0.25) AS p25,
       quantile_cont(points_pg, 0.5) AS median, quantile_cont(points_pg, 0.75) AS p75, max(points_pg) AS highest
FROM (
    SELECT *, count(*) OVER (PARTITION BY competition, season)::INT AS league_size
    FROM standings ANTI JOIN running_leagues USING (competition, season)
)
GROUP BY ALL

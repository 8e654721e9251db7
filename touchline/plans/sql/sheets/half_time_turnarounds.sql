WITH halves AS (
    SELECT division, season, unnest([home_team, away_team]) AS team, unnest([hthg - htag, htag - hthg]) AS lead,
           [0, 1, 3][sign(unnest([fthg - ftag, ftag - fthg])) + 2] AS points
    FROM (SELECT DISTINCT * FROM sheet_rows)
    WHERE division IS NOT NULL AND home_team <> away_team AND fthg + ftag + hthg + htag IS NOT NULL
)
SELECT division, season, team, count(*) FILTER (lead > 0) AS led, count(*) FILTER (lead = 0) AS level,
       count(*) FILTER (lead < 0) AS trailed, count(*) FILTER (lead < 0 AND points = 3) AS comeback_wins,
       sum(if(lead < 0, points, 0))::BIGINT AS points_from_behind,
       sum(if(lead > 0, 3 - points, 0))::BIGINT AS points_dropped
FROM halves
GROUP BY ALL

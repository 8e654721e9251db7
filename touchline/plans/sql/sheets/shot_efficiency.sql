WITH shooting AS (
    SELECT division, season, unnest([home_team, away_team]) AS team, unnest([home, away]) AS own,
           unnest([away, home]) AS other
    FROM (
        SELECT DISTINCT *, [home_shots, home_on_target, fthg] AS home, [away_shots, away_on_target, ftag] AS away
        FROM sheet_rows
    )
    WHERE division IS NOT NULL AND home_team <> away_team AND list_count(home || away) = 6
)
SELECT division, season, team, count(*) AS games, sum(own[1])::BIGINT AS shots, sum(own[2])::BIGINT AS on_target,
       sum(own[3])::BIGINT AS goals, on_target / nullif(shots, 0) AS accuracy, goals / nullif(shots, 0) AS conversion,
       shots / nullif(shots + sum(other[1]), 0) AS shot_share,
       sum(other[2] - other[3]) / nullif(sum(other[2]), 0) AS save_rate
FROM shooting
GROUP BY division, season, team

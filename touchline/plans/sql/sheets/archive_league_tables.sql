WITH results AS (
    SELECT file_path, unnest([home_team, away_team]) AS team, unnest([fthg, ftag])::INT AS own,
           unnest([ftag, fthg])::INT AS other
    FROM (SELECT DISTINCT file_path, match_date, home_team, away_team, fthg, ftag FROM text_lines)
    WHERE home_team <> away_team AND regexp_full_match(fthg || ':' || ftag, '[+-]?\d+:[+-]?\d+')
)
SELECT file_path, team, count(*) AS played, count(*) FILTER (own > other) AS won,
       count(*) FILTER (own = other) AS drawn, count(*) FILTER (own < other) AS lost,
       sum(own)::BIGINT AS goals_for, sum(other)::BIGINT AS goals_against, 3 * won + drawn AS points,
       row_number() OVER (
           PARTITION BY file_path ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team
       )::INT AS position
FROM results
GROUP BY file_path, team

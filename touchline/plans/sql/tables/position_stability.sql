WITH holds AS (
    SELECT competition, season, team, position, count(*) AS length, min(matchday) AS since
    FROM (
        SELECT *, row_number() OVER (PARTITION BY competition, season, team ORDER BY matchday)
                  - row_number() OVER (PARTITION BY competition, season, team, position ORDER BY matchday) AS island
        FROM matchday_tables
    )
    GROUP BY competition, season, team, position, island
)
SELECT competition, season, team, arg_max(position, since) AS last_position, min(position) AS best_position,
       max(position) AS worst_position, sum(if(position = 1, length, 0))::BIGINT AS tables_on_top,
       count(*) - 1 AS changes, max(length) AS longest_hold, max(since) AS settled_matchday
FROM holds
GROUP BY ALL

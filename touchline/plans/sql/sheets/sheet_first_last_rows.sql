SELECT * FROM (
    SELECT division, season, unnest(['first', 'last']) AS edge, unnest([n, size + 1 - n])::INT AS place,
           day AS match_date, referee, home_team, away_team, fthg, ftag
    FROM (
        SELECT *, count(*) OVER sheet AS size,
               row_number() OVER (sheet ORDER BY day, referee, home_team, away_team, fthg, ftag) AS n
        FROM sheet_rows LEFT JOIN day_first_dates ON written = match_date
        WHERE division IS NOT NULL
        WINDOW sheet AS (PARTITION BY division, season)
    )
)
WHERE place <= 5

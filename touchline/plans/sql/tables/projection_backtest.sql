WITH errors AS (
    SELECT played::INT AS season_games, game_no::INT AS after_games,
           (sum(g.points) OVER (PARTITION BY competition, season, team ORDER BY game_no) * played
            - t.points * game_no) / game_no AS miss
    FROM team_games g
    JOIN team_totals t USING (competition, season, team)
    ANTI JOIN running_leagues USING (competition, season)
)
SELECT season_games, after_games, count(*) AS team_seasons, avg(abs(miss)) AS mean_abs_error,
       sqrt(avg(miss * miss)) AS root_mean_sq_error, count(*) FILTER (abs(miss) <= 3) AS within_three
FROM errors
WHERE after_games < season_games
GROUP BY ALL

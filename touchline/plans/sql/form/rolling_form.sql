WITH earlier AS (
    SELECT g.*, left(results, game_no - 1) AS letters,
           coalesce(list(g.points) OVER (
               PARTITION BY competition, season, team ORDER BY game_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), [0]) AS earned
    FROM team_games g JOIN team_totals USING (competition, season, team)
)
SELECT match_id, team, competition, season, game_no::INT AS game_no, result, list_sum(earned)::BIGINT AS points_before,
       right(letters, 5) AS form_before, list_sum(list_reverse(earned)[:5])::BIGINT AS form_points_before,
       length(string_split(letters, 'L')[-1]) AS unbeaten_before
FROM earlier

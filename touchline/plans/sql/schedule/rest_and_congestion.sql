WITH rested AS (
    SELECT match_id, team, kickoff,
           date_sub('hour', lag(kickoff) OVER (PARTITION BY team ORDER BY kickoff, match_id), kickoff) AS rest_hours,
           count(*) OVER (
               PARTITION BY team ORDER BY kickoff
               RANGE BETWEEN INTERVAL 336 HOURS PRECEDING AND CURRENT ROW EXCLUDE GROUP
           ) AS games_prior_14_days
    FROM team_games
)
SELECT match_id, t.team, t.kickoff, t.rest_hours, o.rest_hours AS opponent_rest_hours, t.games_prior_14_days
FROM rested t JOIN rested o USING (match_id)
WHERE t.team <> o.team

SELECT strftime(fetched_at, '%Y%m%d') AS run_date, competition, season, element_no,
       strftime(fetched_at, '%Y%m%d-%H%M') AS run_stamp, match_id, home_team, away_team, home_goals, away_goals
FROM match_elements
WHERE payload_id IN (SELECT arg_min(payload_id, age) FROM result_lists GROUP BY competition, season, fetched_at::DATE)

SELECT update_id, match_id, competition, season, status, home_goals, away_goals, last_updated,
       received_at::DATE AS received_day, lag_seconds
FROM deliveries

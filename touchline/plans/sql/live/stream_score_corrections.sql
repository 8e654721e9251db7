SELECT update_id, match_id, last_updated AS corrected_at, lag(home_goals || '-' || away_goals) OVER scores AS old_score,
       home_goals || '-' || away_goals AS new_score,
       sign(home_goals - away_goals) <> lag(sign(home_goals - away_goals)) OVER scores AS outcome_changed
FROM versions
WHERE status = 'FINISHED' AND home_goals + away_goals IS NOT NULL
WINDOW scores AS (PARTITION BY match_id ORDER BY version)
QUALIFY old_score <> new_score AND update_id IS NOT NULL

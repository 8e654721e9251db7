SELECT match_id, venue, score, goals_for || '-' || goals_against AS own_score FROM sides WHERE status = 'FINISHED'

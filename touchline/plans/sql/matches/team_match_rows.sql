SELECT match_id, venue, competition, season, kickoff, matchday, team, opponent, goals_for, goals_against, score,
       result, points, winner_result
FROM sides
WHERE status = 'FINISHED'

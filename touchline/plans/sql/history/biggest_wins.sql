SELECT competition,
       row_number() OVER (PARTITION BY competition ORDER BY margin DESC, goals_for DESC, kickoff, match_id)::INT
           AS place,
       match_id, season, team AS winner, opponent AS loser, score, margin
FROM team_games
WHERE margin > 0
QUALIFY place <= 10

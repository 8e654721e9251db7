WITH shown AS (SELECT competition, season, kickoff, match_id, home_team, away_team FROM listing)
(SELECT *, 'first' AS edge FROM shown ORDER BY kickoff, match_id LIMIT 5)
UNION ALL
(SELECT *, 'last' FROM shown ORDER BY kickoff DESC, match_id DESC LIMIT 5)

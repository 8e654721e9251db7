SELECT match_id, status, row_number() OVER (PARTITION BY status ORDER BY kickoff, match_id) AS row_no, kickoff,
       matchday, home_team, away_team, home_goals, away_goals
FROM listing
WHERE competition = 'OPEN' AND season = 2022 AND status IN ('FINISHED', 'SCHEDULED')
